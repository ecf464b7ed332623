"""Property tests on random made-up rows, and a brute-force check of flattening."""

from __future__ import annotations

import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import builders as b
from tests.compare import spark_rows
from wardflow.operators import surveys
from wardflow.operators.flatten import column_name, flatten_json
from wardflow.plans import jobs

FORMS = ["Log book record", "WIMC meeting", "Tank Cleaning", None]
STAMPS = ["2024-01-01T00:00:00.000Z", "2024-01-01T01:00:00.000Z", "2024-01-02T00:00:00Z", None]

row = st.fixed_dictionaries({
    "id": st.sampled_from(["a", "b", "c", "d", "e"]),
    "subject": st.sampled_from(["s1", "s2"]),
    "form": st.sampled_from(FORMS),
    "remark": st.sampled_from(["ok", "leak", "", None]),
    "created": st.sampled_from(STAMPS[:3]),
    "modified": st.sampled_from(STAMPS),
    "user": st.sampled_from(["u1", "U1", None]),
})


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=12))
def test_dedup_properties(spark, rows):
    # random made-up submissions with repeats, NULLs and shared content
    enc = b.encounters_df(spark, [b.encounter(r["id"], subject_id=r["subject"], form=r["form"],
                                              observations={"Remarks": r["remark"]},
                                              created_at=r["created"], modified_at=r["modified"],
                                              user=r["user"]) for r in rows])
    norm = surveys.normalize_encounters(enc)
    once = surveys.dedup_encounters(norm)
    twice = surveys.dedup_encounters(once.drop("row_number"))
    assert Counter(spark_rows(once)) == Counter(spark_rows(twice))
    keys = [tuple(r[c] for c in surveys.DEDUP_KEY) for r in once.collect()]
    assert len(keys) == len(set(keys))
    assert set(keys) == {tuple(r[c] for c in surveys.DEDUP_KEY) for r in norm.collect()}


def _expected_cell(value):
    """A comparable form of one flattened value, from the parsed JSON."""
    if value is None:
        return None
    if isinstance(value, bool):
        return ("text", json.dumps(value))
    if isinstance(value, (int, float)):
        return ("number", float(value))
    if isinstance(value, (list, dict)):
        return ("json", json.dumps(value, sort_keys=True))
    return ("text", value)


def _got_cell(text, want):
    if text is None:
        return None
    kind = want[0] if want else "text"
    if kind == "number":
        return ("number", float(text))
    if kind == "json":
        return ("json", json.dumps(json.loads(text), sort_keys=True))
    return ("text", text)


def test_flatten_matches_brute_force(spark, sf0001):
    flat = jobs.flatten_observations(spark, sf0001)
    raw = [(r.ID, r.observations) for r in
           jobs.normalize_encounters(spark, sf0001).selectExpr("id AS ID", "observations").collect()]
    parsed = []
    keys = set()
    for rid, text in raw:
        obj = json.loads(text) if text else {}
        obj = obj if isinstance(obj, dict) else {}
        keys |= set(obj)
        parsed.append((rid, obj))
    names = {column_name(k): k for k in keys}
    assert sorted(flat.columns[1:]) == sorted(names)
    order = flat.columns[1:]
    expected = Counter((rid, *[_expected_cell(obj.get(names[c])) for c in order])
                       for rid, obj in parsed)
    by_id = {}
    for rid, obj in parsed:
        by_id.setdefault(rid, []).append(obj)
    got = Counter()
    for r in flat.collect():
        # read each cell with the kind the JSON value has in some row of that id
        sample = {c: next((_expected_cell(o.get(names[c])) for o in by_id[r.ID]
                           if o.get(names[c]) is not None), None) for c in order}
        got[(r.ID, *[_got_cell(r[c], sample[c]) for c in order])] += 1
    assert got == expected


def test_flatten_keeps_keys_of_one_name_apart(spark):
    df = spark.createDataFrame([("1", '{"a b": 1, "a-b": 2}')], "id string, j string")
    assert flatten_json(df, "j", "id").first().asDict() == {"id": "1", "a_b": "1", "a_b_2": "2"}
