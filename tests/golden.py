"""A tiny release whose scorecard can be checked by hand.

All rows are made up for the tests. Six providers: one with no penalty rows,
one with no quality rows, one with no hospital row (it still sets a scaling
bound), one unrated hospital, a volume band that fails to parse, a survey
provider with two rows and one with an unparsable survey score.
"""

from __future__ import annotations

import datetime as dt
import os

from carelens.schemas import RAW_COLUMNS, raw_schema

LOWER = ["VTE_6", "ED_1b", "ED_2b", "OP_18b", "OP_20", "OP_21", "OP_5"]
RATES = ["OP_23", "OP_29", "OP_30", "OP_4", "VTE_5", "STK_4"]
CARE_IDS = ["EDV"] + LOWER + RATES + ["IMM_2", "OP_31"]
OUTCOME_IDS = ["MORT_30_AMI", "MORT_30_CABG", "MORT_30_COPD", "MORT_30_HF", "MORT_30_PN",
               "MORT_30_STK", "READM_30_HF"]
NA = "Not Available"
ARRIVED = dt.datetime(2024, 11, 4, 12, 0, 0)


def _row(table: str, **values):
    return tuple(values.get(c) for c in RAW_COLUMNS[table])


def tables():
    hospitals = [_row("hospital_general", provider_id=p, hospital_name=n, state=s,
                      hospital_overall_rating=r)
                 for p, n, s, r in [("010001", "ALPHA", "AL", "4"), ("010002", "BRAVO", "AL", NA),
                                    ("020001", "CHARLIE", "AK", "2"),
                                    ("020002", "DELTA", "AK", "5"), ("030001", "ECHO", "AZ", "3")]]
    care = []

    def add_care(provider, measure, score):
        care.append(_row("effective_care", provider_id=provider, measure_id=measure,
                         score=score, received_at=ARRIVED))

    for p, s in [("010001", "Low (0 - 19,999)"), ("010002", "Medium (20,000 - 39,999)"),
                 ("020001", "High (40,000 - 59,999)"), ("020002", "Very High (60,000+)")]:
        add_care(p, "EDV", s)
    for m in LOWER:
        for p, s in [("010001", "10"), ("010002", "20"), ("020001", NA), ("020002", "30"),
                     ("999999", "40")]:
            add_care(p, m, s)
    for m in RATES:
        for p, s in [("010001", "90"), ("010002", "80"), ("020001", "70"), ("020002", "60")]:
            add_care(p, m, s)
    for p, s in [("010001", "50"), ("010002", "100"), ("030001", "75")]:
        add_care(p, "IMM_2", s)
    readm = [_row("readmissions", provider_id=p, measure_id=m, score=s, received_at=ARRIVED)
             for m, p, s in [
                 ("MORT_30_HF", "010001", "14.5"), ("MORT_30_HF", "010002", "10.4"),
                 ("MORT_30_HF", "020001", "12"), ("MORT_30_HF", "020002", NA),
                 ("MORT_30_HF", "030001", "11"), ("MORT_30_HF", "999999", "9"),
                 ("MORT_30_AMI", "010001", "12"), ("MORT_30_AMI", "020001", "16"),
                 ("READM_30_HF", "010001", "20"), ("READM_30_HF", "010002", "21.5"),
                 ("READM_30_PN", "010001", "17"), ("READM_30_PN", "010002", "19")]]
    surveys = [_row("survey_responses", provider_number=p, hcahps_base_score=b,
                    hcahps_consistency_score=c)
               for p, b, c in [("010001", "60", "15"), ("010001", "50", "20"),
                               ("010002", "80", "20"), ("020001", "30", "10"),
                               ("020002", "70", "18"), ("030001", NA, "12")]]
    measures = [_row("measure_dates", measure_id=m, measure_name=f"Measure {m}")
                for m in CARE_IDS + OUTCOME_IDS]
    return {"hospital_general": hospitals, "effective_care": care, "readmissions": readm,
            "survey_responses": surveys, "measure_dates": measures}


def write_release(spark, folder: str) -> str:
    for name, rows in tables().items():
        spark.createDataFrame(rows, raw_schema(name)).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
