"""The database mirror against a plain replay of the change feeds."""

import json

from rivulet.plans import cdc, mirror
from rivulet.sinks import upsert_log
from tests.util import read_pandas


def replayed(payloads):
    """(db, table, id, column) -> value as text, by the last event of each row."""
    last, columns = {}, {}
    for e in map(json.loads, payloads):
        source, image = e["source"], e["before"] if e["op"] == "d" else e["after"]
        table = (source["db"], source["table"])
        columns.setdefault(table, set()).update(*[i for i in (e["before"], e["after"]) if i])
        at = (source["file"], source["pos"], source["row"])
        if (*table, image["id"]) not in last or at > last[*table, image["id"]][0]:
            last[*table, image["id"]] = at, e["op"], image
    return {(*key, c): None if image.get(c) is None else str(image[c])
            for key, (_, op, image) in last.items() if op != "d" for c in columns[key[:2]]}


def test_mirror_equals_a_replay_of_both_feeds(spark, sf):
    got = mirror.cdc_database_mirror(spark, sf).collect()
    want = replayed([p for name in mirror.FEEDS for p in read_pandas(sf, name)["payload"]])
    assert len(got) == len(want) and {tuple(r)[:4]: r["value"] for r in got} == want
    articles = {(r["id"], r["value"]) for r in got if r["db"] == "blog" and r["table_name"] == "articles" and r["column_name"] == "title"}
    assert articles == {(r["id"], r["title"]) for r in cdc.cdc_article_replica(spark, sf).collect()}


def event(pos, op, image, table="parts"):
    """A change of a shop's table, made up for the test."""
    return json.dumps({"before": image if op == "d" else None, "after": None if op == "d" else image, "op": op,
                       "source": {"db": "shop", "table": table, "file": "log.1", "pos": pos, "row": 0}})


def test_columns_follow_the_feed(spark, tmp_path):
    batches = [
        [event(1, "c", {"id": 1, "price": 5, "note": None}), event(2, "c", {"id": 2, "price": 7, "note": None}), event(9, "c", {"id": 1, "ok": True}, "Parts")],
        [event(4, "u", {"id": 1, "price": 5.25, "note": None, "unit.size": "5"}), event(3, "u", {"id": 1, "price": 6, "note": None})],
        [event(5, "d", {"id": 2, "price": 7, "note": None}), event(6, "c", {"id": 3, "price": 8, "note": "new"})],
    ]
    path = str(tmp_path)
    upsert_log.init_log(spark, f"{path}/columns", mirror.COLUMNS_SCHEMA)
    write = mirror.mirror_writer(path)
    for n in (0, 1, 1, 2, 2):  # repeated batches change nothing
        write(spark.createDataFrame([(p,) for p in batches[n]], "payload string"), n)
    got = {tuple(r)[1:4]: r["value"] for r in mirror.mirrored_values(spark, path).collect()}
    assert got == {k[1:]: {"True": "true"}.get(v, v) for k, v in replayed(sum(batches, [])).items()}
    versions = mirror.known_columns(spark, path)["shop", "parts"]
    assert [v["price"] for v in versions.values()] == ["bigint", "string", "string"] and versions[2]["note"] == "string"
    assert dict(mirror.read_mirrored(spark, path, ("shop", "Parts"), mirror.known_columns(spark, path)["shop", "Parts"]).dtypes) == {"id": "bigint", "ok": "boolean"}


def test_no_events_give_no_rows(spark, tmp_path):
    upsert_log.init_log(spark, f"{tmp_path}/columns", mirror.COLUMNS_SCHEMA)
    mirror.mirror_writer(str(tmp_path))(spark.createDataFrame([], "payload string"), 0)
    assert mirror.mirrored_values(spark, str(tmp_path)).count() == 0
