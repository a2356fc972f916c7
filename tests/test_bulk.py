"""Bulk document changes checked against a one-request-at-a-time simulation."""

import json

import pytest

from eddy.plans import profiles as P
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import duck

FIELDS = {"name": str, "tag": str, "age": int, "score": int}


def _body_ok(body):
    if body is None:
        return None
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    for f, kind in FIELDS.items():
        if f in obj and obj[f] is not None:
            v = obj[f]
            if kind is str and not isinstance(v, str):
                return None
            if kind is int and (isinstance(v, bool) or not isinstance(v, int)):
                return None
    return obj


def simulate(con, actions=None):
    docs = {r[0]: dict(zip(["name", "tag", "age", "score", "klass"], r[1:]))
            for r in con.execute("SELECT _id, name, tag, age, score, klass FROM profiles").fetchall()}
    ops = con.execute("SELECT op_id, batch_id, seq, action, doc_id, body, klass FROM profile_ops "
                      "ORDER BY batch_id, seq").fetchall()
    report = []
    for op_id, b, s, action, doc_id, body, klass in ops:
        if actions is not None and action not in actions:
            continue
        obj = _body_ok(body) if action in ("index", "create", "update") else None
        exists = doc_id in docs
        if action == "index" and obj is not None:
            out = "updated" if exists else "created"
            docs[doc_id] = {**{f: obj.get(f) for f in FIELDS}, "klass": klass}
        elif action == "create" and obj is not None and not exists:
            out = "created"
            docs[doc_id] = {**{f: obj.get(f) for f in FIELDS}, "klass": klass}
        elif action == "update" and obj is not None and exists:
            out = "updated"
            docs[doc_id].update({f: obj[f] for f in FIELDS if f in obj})
        elif action == "delete":
            out = "deleted" if exists else "not_found"
            docs.pop(doc_id, None)
        else:
            out = "failed"
        report.append((op_id, b, s, doc_id, action, out))
    final = [(k, v["name"], v["tag"], v["age"], v["score"], v["klass"]) for k, v in docs.items()]
    return final, report


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_bulk_apply_and_report(spark, base, odd_base, which):
    folder = base if which == "sf0.01" else odd_base
    final, report = simulate(duck(folder))
    assert_same_rows(rows_of_spark(P.profile_bulk_apply(spark, folder)), final)
    assert_same_rows(rows_of_spark(P.profile_bulk_report(spark, folder)), report)


@pytest.mark.parametrize("fn,action", [(P.profile_put, "index"), (P.profile_partial_update, "update"),
                                       (P.profile_delete, "delete")])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_single_action_requests(spark, base, odd_base, fn, action, which):
    folder = base if which == "sf0.01" else odd_base
    final, _ = simulate(duck(folder), actions={action})
    assert_same_rows(rows_of_spark(fn(spark, folder)), final)


def test_failed_item_does_not_stop_the_rest(spark, tmp_path):
    # Made-up requests for the test: a bad body between two good updates.
    profiles = spark.createDataFrame(
        [("1", "ann", "x", 10, 1, "class1")], "_id string, name string, tag string, age long, score long, klass string")
    ops = spark.createDataFrame(
        [(1, 0, 0, "update", "1", '{"age": 11}', None),
         (2, 0, 1, "update", "1", '{"age": "old"}', None),
         (3, 0, 2, "update", "1", '{"name": null}', None),
         (4, 1, 0, "create", "1", '{"name": "dup"}', "class2"),
         (5, 1, 1, "delete", "2", None, None),
         (6, 1, 2, "upsert", "1", '{"age": 1}', None)],
        "op_id long, batch_id long, seq int, action string, doc_id string, body string, klass string")
    from eddy.operators.documents import bulk_apply, bulk_outcomes
    out = bulk_outcomes(profiles, ops, P.FIELDS).orderBy("op_id").select("outcome").collect()
    assert [r[0] for r in out] == ["updated", "failed", "updated", "failed", "not_found", "failed"]
    final = bulk_apply(profiles, ops, P.FIELDS).collect()
    assert [tuple(r) for r in final] == [("1", None, "x", 11, 1, "class1")]
