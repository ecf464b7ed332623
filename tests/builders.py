"""Small raw-table builders for hand-worked cases.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from wardflow.sources.schemas import DOCUMENT_TABLE, ENCOUNTERS, ROSTER, SUBJECTS


def audit(created_by="user1", created_at="2024-03-01T10:00:00.000Z", modified_at=None):
    a = {"Created by": created_by, "Created at": created_at}
    if modified_at is not None:
        a["Last modified at"] = modified_at
    return json.dumps(a)


def encounter(id, subject_id="s1", form="Log book record", observations=None,
              created_at="2024-03-01T10:00:00.000Z", modified_at="2024-03-01T10:00:00.000Z",
              user="user1", voided=False):
    row = {f.name: None for f in ENCOUNTERS.fields}
    row.update({"ID": id, "Subject_ID": subject_id, "Encounter_type": form, "Voided": voided,
                "audit": audit(user, created_at),
                "observations": observations if isinstance(observations, str) or observations is None
                else json.dumps(observations),
                "last_modified_at": modified_at, "Subject_type": "Ward"})
    return row


def subject(id, ward="W07", block="B1", district="North Side", gp="Old Town",
            created_at="2023-01-01T00:00:00.000Z", modified_at="2023-01-01T00:00:00.000Z"):
    row = {f.name: None for f in SUBJECTS.fields}
    row.update({"ID": id, "Subject_type": "Ward", "Voided": False,
                "audit": audit("admin", created_at),
                "location": json.dumps({"Ward": ward, "Block": block, "District": district,
                                        "Gram Panchayat": gp}),
                "last_modified_at": modified_at})
    return row


def df(spark, schema, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)


def encounters_df(spark, rows):
    return df(spark, ENCOUNTERS, rows)


def subjects_df(spark, rows):
    return df(spark, SUBJECTS, rows)


def roster_df(spark, rows):
    return spark.createDataFrame(rows, ROSTER)


def documents_df(spark, docs):
    """One loaded row per document (dicts are serialized, strings kept as written)."""
    rows = []
    for i, d in enumerate(docs):
        data = d if isinstance(d, str) or d is None else json.dumps(d)
        rows.append((f"load-{i}", data, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=i)))
    return spark.createDataFrame(rows, DOCUMENT_TABLE)
