"""The golden month: January 2025 for three stores and thirteen workers.

This is the one fully worked sample month of the planning spreadsheets (stores,
templates, roster and a published roster), rebuilt here as small DataFrames so
the tests need no files. Plan id 1.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from shiftwise.sources.tables import SCHEMAS

PLAN = 1
WEEK = ["LU", "MA", "MI", "JU", "VI", "SA", "DO"]

# Templates in file order: store, days, open, close, start, end, headcount.
TEMPLATES = [
    ("T_MB", "LU, MA, MI, JU, VI, SA, DO", 9, 18, 9, 18, 1),
    ("T_EC", "LU, MA, MI, JU, VI, SA", 7, 20, 7, 15, 1),
    ("T_EC", "LU, MA, MI, JU, VI, SA", 7, 20, 12, 20, 1),
    ("T_EC", "DO", 9, 18, 9, 18, 1),
    ("T_CT", "LU, MA, MI, JU", 6, 20, 6, 14, 2),
    ("T_CT", "LU, MA, MI, JU", 6, 20, 13, 20, 4),
    ("T_CT", "VI, SA", 6, 21, 6, 14, 2),
    ("T_CT", "VI, SA", 6, 21, 13, 21, 4),
    ("T_CT", "DO", 6, 21, 6, 14, 3),
    ("T_CT", "DO", 6, 21, 13, 21, 5),
    ("T_CT", "FE", 6, 21, 6, 14, 2),
    ("T_CT", "FE", 6, 21, 13, 21, 5),
]

# Roster in upload order: name, home store, vacation text, sick text.
WORKERS = [
    ("E_AG", "T_MB", None, None), ("E_CG", None, None, None),
    ("E_YS", "T_EC", "[2, 3, 4, 7, 8, 9, 10, 11, 13, 14, 15, 16, 17, 18, 20]", None),
    ("E_ZC", None, None, None), ("E_NJ", None, None, None), ("E_LV", "T_CT", None, None),
    ("E_LR", None, "[25, 26]", None), ("E_JM", None, None, None), ("E_AM", None, None, None),
    ("E_NB", None, None, "[7, 8, 9, 10]"), ("E_JR", None, None, None), ("E_AQ", None, None, None),
    ("E_AD", None, None, None),
]

# The published roster: per worker, the template letter worked on days 1..31
# ('a' is the first template above), '.' for no shift.
ROSTER = {
    "E_AG": "a..a.aaaaaaa.aa.aa..aaaaaa.a.aa",
    "E_CG": "keggdl..bggj..eeggjeeeegbie.e.g",
    "E_YS": "...........d........bbb.c.bbbcc",
    "E_ZC": "lbhbi.bbch.ibbbbc.iec.cbgicc.b.",
    "E_NJ": "lc.hi.ccehhicccchhi.ec.hhje.c.h",
    "E_LV": "lehhj.eeehhjeeeehhj..e.hhj.ee.h",
    "E_LR": "laahjleefhh.f.f.hhj.f.fh..feafh",
    "E_JM": "l.g.jlfffbbjffffbbjff.echjff.fb",
    "E_AM": ".fccilfffccjaffa.cafff.g.dfffe.",
    "E_NB": "kfbgak....g.fe.fggia.ff.gja.ffg",
    "E_JR": ".fhhjkfffghiff.fhhjf.ffhhi.ffeh",
    "E_AQ": ".fh.jlff...jefff..dffff..jffff.",
    "E_AD": "...............................",
}
HOLIDAYS = [1, 6]


def _code(day: int, template_seq: int) -> str:
    if TEMPLATES[template_seq][1] == "FE":
        return "FE"
    return WEEK[datetime.date(2025, 1, day).weekday()]


def roster_rows() -> list[tuple]:
    rows = []
    worker_seq = {w[0]: i for i, w in enumerate(WORKERS)}
    for name, line in ROSTER.items():
        for day, letter in enumerate(line, start=1):
            if letter == ".":
                continue
            t = ord(letter) - ord("a")
            store, days, o, c, s, e, _ = TEMPLATES[t]
            code = _code(day, t)
            tokens = [x.strip() for x in days.split(",")]
            rows.append(((t, tokens.index(code), day, worker_seq[name]), name, store, code, o, c, s, e, day))
    rows.sort()
    stamp = datetime.datetime(2024, 12, 20, 8, 0, 0)
    return [(i, PLAN, name, store, code, float(o), float(c), float(c - o), float(s), float(e), float(e - s),
             day, stamp) for i, (_, name, store, code, o, c, s, e, day) in enumerate(rows)]


def golden_tables(spark: SparkSession) -> dict[str, DataFrame]:
    stores = [("T_MB", False, []), ("T_EC", True, [20]), ("T_CT", True, [])]
    settings = [(PLAN, 2025, 1, "CO", 46, stores, datetime.datetime(2024, 12, 1))]
    holidays = [("CO", datetime.date(2025, 1, d), f"holiday {d}") for d in HOLIDAYS]
    workers = [(PLAN, i, n, h, v, s, None) for i, (n, h, v, s) in enumerate(WORKERS)]
    templates = [(PLAN, i, st, d, float(o), float(c), float(s), float(e), h, 0.0)
                 for i, (st, d, o, c, s, e, h) in enumerate(TEMPLATES)]
    data = {"plan_settings": settings, "holiday_calendar": holidays, "staff_roster": workers,
            "shift_patterns": templates, "roster_assignments": roster_rows()}
    return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in data.items()}


def write_golden(spark: SparkSession, folder: str) -> str:
    for name, df in golden_tables(spark).items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
