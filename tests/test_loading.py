"""Stage files, landing, staging typing, the fact load and the stored aggregates.

JSON and typing rules are checked against a plain-Python reading of the same
staged files; loads against SQL over the staging table; streams against the
batch result, also across several micro-batches, restarts and replays.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from minutely.operators import products, recovery, spread
from minutely.plans import dashboard as d
from minutely.plans import history as h
from minutely.plans import loading as L
from minutely.sources.tables import read_table
from minutely.streaming import aggregates as agg
from minutely.streaming.pipeline import SalesPipeline, run_available, start
from minutely.streaming.positions import FeedConsumer
from tests.conftest import assert_same_rows, data_dir, writing_tasks

SCALES = ["sf0.01", "odd"]


def _array(body):
    try:
        value = json.loads(body, parse_float=Decimal)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def _value(v):
    """A JSON value in comparable form: numbers by value, objects by sorted keys."""
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, Decimal)):
        return "#" + format(Decimal(v).normalize(), "f")
    if isinstance(v, list):
        return [_value(x) for x in v]
    return {k: _value(x) for k, x in v.items()}


def _dump(v):
    return json.dumps(_value(v), sort_keys=True)


def _canon(element):
    return _dump(json.loads(element, parse_float=Decimal))


def _counted(spark, scale):
    files = read_table(spark, data_dir(scale), "sale_files").collect()
    loaded = {r.file_name for r in read_table(spark, data_dir(scale), "sale_feed").select("file_name").collect()}
    first = {}
    for f in sorted(files, key=lambda r: (r.staged_at, r.file_id)):
        first.setdefault(f.file_name, f)
    return [f for name, f in first.items() if name not in loaded]


def _money(x):
    if isinstance(x, bool) or not isinstance(x, (int, Decimal)):
        return None, False
    cents = Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return (cents, True) if abs(cents) < Decimal("100000000") else (None, False)


_TS = re.compile(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?$")


def _timestamp(x):
    m = _TS.match(x) if isinstance(x, str) else None
    if not m:
        return None, False
    try:
        base = dt.datetime.strptime(m.group(1), "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None, False
    micros = int(((m.group(2) or "") + "000000")[:6])
    return base.replace(microsecond=micros), True


def _text(x):
    if x is None or isinstance(x, str):
        return x
    return str(x)


def _type(obj):
    """(staging values, failing field) of one object element, by the staging rules."""
    get = obj.get
    q = get("quantity")
    checks = []
    q_ok = q is None or (isinstance(q, int) and not isinstance(q, bool))
    checks.append(("quantity", q_ok))
    up, up_ok = _money(get("unit_price")) if get("unit_price") is not None else (None, True)
    ta, ta_ok = _money(get("total_amount")) if get("total_amount") is not None else (None, True)
    ts, ts_ok = _timestamp(get("order_timestamp")) if get("order_timestamp") is not None else (None, True)
    checks += [("unit_price", up_ok), ("total_amount", ta_ok), ("order_timestamp", ts_ok)]
    failing = next((name for name, ok in checks if not ok), None)
    values = (_text(get("order_id")), _text(get("product_id")), _text(get("product_name")), _text(get("category")),
              q if q_ok else None, up, ta, _text(get("region")), ts)
    return values, failing


def _expected_staging(spark, scale):
    rows, rejects = [], []
    for f in _counted(spark, scale):
        elements = _array(f.body)
        if elements is None:
            rejects.append((f.file_id, f.file_name, None, "malformed_file", None))
            continue
        for pos, e in enumerate(elements):
            if not isinstance(e, dict):
                rejects.append((f.file_id, f.file_name, pos, "not_object", None))
                continue
            values, failing = _type(e)
            if failing:
                rejects.append((f.file_id, f.file_name, pos, "bad_value", failing))
            else:
                rows.append((*values, f.file_name, pos))
    return rows, rejects


@pytest.mark.parametrize("scale", SCALES)
def test_json_array_explode_matches_python(spark, scale):
    expected = []
    for f in read_table(spark, data_dir(scale), "sale_files").collect():
        for pos, e in enumerate(_array(f.body) or []):
            expected.append((f.file_id, pos, _dump(e)))
    got = [(r.file_id, r.pos, _canon(r.element)) for r in L.json_array_explode_job(spark, data_dir(scale)).collect()]
    assert sorted(got) == sorted(expected)


def test_repeated_keys_and_fractions_of_an_element(spark, tmp_path):
    """A repeated key costs no other element, and 2.0 is no JSON integer."""
    body = '[{"order_id": "a", "quantity": 1, "quantity": 3}, {"order_id": "b", "quantity": 2.0}, {"order_id": "c"}]'
    files = spark.createDataFrame([(1, "new.json", body)], "file_id bigint, file_name string, body string") \
        .withColumn("staged_at", F.localtimestamp())
    pipe = SalesPipeline(spark, str(tmp_path / "tables"))
    pipe.type_batch(pipe.land_batch(files, 0), 0, 1)
    assert_same_rows(pipe.staging.read().select("order_id", "quantity").collect(), [("a", 3), ("c", None)])
    assert_same_rows(pipe.element_rejects.read().select("file_pos", "reason", "field").collect(), [(1, "bad_value", "quantity")])


def test_jobs_continue_in_the_folder_of_an_earlier_run(spark):
    odd = data_dir("odd")
    for job in (L.landing_bulk_load_job, L.stage_file_ingest_job, L.process_new_sales_job, L.tot_revenue_job):
        first = job(spark, odd, run_id="same").collect()
        assert first
        assert_same_rows(job(spark, odd, run_id="same").collect(), first)


@pytest.mark.parametrize("scale", SCALES)
def test_landing_bulk_load_counts_each_path_once(spark, scale):
    expected = [(f.file_id, f.file_name, pos, _dump(e))
                for f in _counted(spark, scale) for pos, e in enumerate(_array(f.body) or [])]
    got = L.landing_bulk_load_job(spark, data_dir(scale)).collect()
    assert sorted((r.file_id, r.file_name, r.file_pos, _canon(r.element)) for r in got) == sorted(expected)


def test_landing_rerun_adds_nothing_and_stream_equals_batch(spark, tmp_path):
    files = read_table(spark, data_dir("odd"), "sale_files")
    loaded = read_table(spark, data_dir("odd"), "sale_feed").select("file_name").distinct()
    pipe = SalesPipeline(spark, str(tmp_path / "bulk"))
    pipe.seed_loaded_paths(loaded)
    pipe.land_batch(files, 0)
    first = pipe.landing.read().count()
    pipe.land_batch(files, 1)
    assert pipe.landing.read().count() == first
    streamed = L.stage_file_ingest_job(spark, data_dir("odd"))
    assert_same_rows(streamed.drop("element").collect(), pipe.landing.read().select(*streamed.columns).drop("element").collect())


@pytest.mark.parametrize("scale", SCALES)
def test_staging_load_and_rejects_match_python(spark, scale):
    rows, rejects = _expected_staging(spark, scale)
    assert_same_rows(L.staging_load_job(spark, data_dir(scale)).collect(), rows)
    assert_same_rows(L.staging_rejects_job(spark, data_dir(scale)).collect(), rejects)


def test_staging_stream_equals_batch(spark):
    assert_same_rows(L.staging_load_stream_job(spark, data_dir("odd")).collect(),
                     L.staging_load_job(spark, data_dir("odd")).collect())


@pytest.mark.parametrize("scale", SCALES)
def test_process_new_sales_matches_sql(spark, duck, scale):
    got = L.process_new_sales_job(spark, data_dir(scale)).collect()
    assert_same_rows(got, duck(scale, L.PROCESS_NEW_SALES_SQL))


def _split_feed(spark, scale, folder, parts=3):
    """Write the feed as `parts` files by load cycle, so a stream sees several micro-batches."""
    feed = read_table(spark, data_dir(scale), "sale_feed")
    bounds = feed.approxQuantile("batch_id", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        part = feed
        if edges[i] is not None:
            part = part.where(F.col("batch_id") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("batch_id") <= edges[i + 1])
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
    return feed.schema


def _stream_parts(spark, folder, schema):
    paths = sorted(os.path.join(folder, p) for p in os.listdir(folder))
    stream = None
    for p in paths:
        s = spark.readStream.schema(schema).parquet(p)
        stream = s if stream is None else stream.unionByName(s)
    return stream


def test_fact_load_over_batches_with_restart_and_replay(spark, duck, tmp_path):
    schema = _split_feed(spark, "odd", str(tmp_path / "feed"))
    pipe = SalesPipeline(spark, str(tmp_path / "pipe"))
    folder = str(tmp_path / "feed")
    parts = sorted(os.listdir(folder))
    # First run sees the first part only; the restart picks up the rest from the checkpoint.
    stream_dir = str(tmp_path / "live")
    os.makedirs(stream_dir)
    import shutil
    shutil.copytree(os.path.join(folder, parts[0]), os.path.join(stream_dir, parts[0]))
    live = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(stream_dir)
    run_available(start(live, pipe.load_facts_batch, pipe.checkpoint("facts")))
    for p in parts[1:]:
        shutil.copytree(os.path.join(folder, p), os.path.join(stream_dir, p))
    run_available(start(live, pipe.load_facts_batch, pipe.checkpoint("facts")))
    assert pipe.fact.committed().count() >= 2
    expected = duck("odd", L.PROCESS_NEW_SALES_SQL)
    assert_same_rows(pipe.facts().select(*L.FACT_OUTPUT).collect(), expected)
    # Replaying the last micro-batch (same batch id, same rows) changes nothing.
    last = pipe.fact.committed().agg(F.max("batch")).first()[0]
    replay = spark.read.parquet(*[os.path.join(folder, p) for p in parts[1:]])
    pipe.load_facts_batch(replay, last)
    assert_same_rows(pipe.facts().select(*L.FACT_OUTPUT).collect(), expected)
    dims = pipe.products().groupBy("product_id").count().where("count > 1").count()
    assert dims == 0


@pytest.mark.parametrize("job,sql", [
    (L.sales_per_minute_stream_job, d.SALES_PER_MINUTE_SQL),
    (L.revenue_by_region_stream_job, d.TOT_REVENUE_SQL),
    (L.units_sold_stream_job, d.TOT_UNITS_SQL),
    (L.tot_revenue_job, d.TOT_REVENUE_SQL),
    (L.tot_units_job, d.TOT_UNITS_SQL),
    (L.incremental_aggregate_refresh_job, L.INCREMENTAL_AGGREGATE_REFRESH_SQL),
    (L.product_merge_stream_job, h.PRODUCT_DIMENSION_MERGE_SQL),
    (L.staging_change_feed_job, L.STAGING_CHANGE_FEED_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("scale", SCALES)
def test_stored_results_match_sql(spark, duck, scale, job, sql):
    assert_same_rows(job(spark, data_dir(scale)).collect(), duck(scale, sql))


def test_incremental_sums_over_batches_equal_one_shot(spark, duck, tmp_path):
    schema = _split_feed(spark, "odd", str(tmp_path / "feed"))
    state = agg.region_sums_state(spark, str(tmp_path / "sums"))
    stream = _stream_parts(spark, str(tmp_path / "feed"), schema)
    run_available(start(stream, state.apply, str(tmp_path / "chk")))
    expected = duck("odd", L.INCREMENTAL_AGGREGATE_REFRESH_SQL)
    assert_same_rows(state.snapshot().select("region", "total_revenue", "total_units").collect(), expected)
    last = state.snapshots.committed().agg(F.max("batch")).first()[0]
    state.apply(read_table(spark, data_dir("odd"), "sale_feed"), last + 1)
    assert_same_rows(state.snapshot().select("region", "total_revenue", "total_units").collect(), expected)


def test_consumer_peek_does_not_move_and_consume_does(spark, tmp_path):
    feed = read_table(spark, data_dir("odd"), "sale_feed")
    c = FeedConsumer(spark, str(tmp_path), "gold")
    c.start_at(L.CONSUMER_POSITION)
    first = c.peek(feed).count()
    assert c.peek(feed).count() == first > 0
    assert c.consume(feed).count() == first
    assert c.peek(feed).count() == 0
    assert FeedConsumer(spark, str(tmp_path), "other").peek(feed).count() == feed.count()


def test_refresh_cycle_covers_old_and_new_sales(spark, duck):
    got = L.sales_refresh_cycle_job(spark, data_dir("odd"))
    staged = L.staging_load_job(spark, data_dir("odd")).count()
    old = duck("odd", "SELECT count(DISTINCT (file_name, file_pos)) FROM sale_feed")[0][0]
    ids = [r.sale_id for r in got.select("sale_id").collect()]
    assert len(ids) == old + staged
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_product_merge_stream_over_batches(spark, duck, tmp_path):
    changes = read_table(spark, data_dir("odd"), "product_changes")
    folder = str(tmp_path / "changes")
    for i, (lo, hi) in enumerate([(None, 20000), (20000, 35000), (35000, None)]):
        part = changes
        if lo is not None:
            part = part.where(F.col("batch_id") > lo)
        if hi is not None:
            part = part.where(F.col("batch_id") <= hi)
        part.coalesce(1).write.parquet(f"{folder}/p{i}")
    from minutely.streaming.products import ProductMerge
    merge = ProductMerge(spark, str(tmp_path / "m"),
                         products.catalog_dimension(read_table(spark, data_dir("odd"), "catalog_rows")))
    run_available(start(_stream_parts(spark, folder, changes.schema), merge.apply, str(tmp_path / "chk")))
    assert_same_rows(merge.dimension().collect(), duck("odd", h.PRODUCT_DIMENSION_MERGE_SQL))


def test_rewritten_batch_replaces_its_whole_output(spark, tmp_path):
    from minutely.streaming.tables import BatchTable, KeyRegistry
    table = BatchTable(spark, str(tmp_path / "t"), "k string, d date", partition_by=("d",))
    first = spark.sql("SELECT * FROM VALUES ('a', DATE'2025-01-01'), ('b', DATE'2025-01-02') AS t(k, d)")
    table.write(first, 0)
    table.write(spark.sql("SELECT 'c' AS k, DATE'2025-01-03' AS d"), 1)
    # A retry of batch 0 that produces fewer dates leaves none of the first attempt's folders.
    table.write(spark.sql("SELECT 'a2' AS k, DATE'2025-01-01' AS d"), 0)
    assert sorted(r.k for r in table.read().collect()) == ["a2", "c"]
    assert table.next_batch() == 2

    registry = KeyRegistry(spark, str(tmp_path / "keys"), buckets=4)
    keys = spark.range(200).selectExpr("concat('f', id % 50) AS file_name", "CAST(id AS INT) AS file_pos")
    registry.add(keys.repartition(8), 0)
    files = [p for p in (tmp_path / "keys" / "batch=0").rglob("*.parquet")]
    assert len(files) == len({p.parent for p in files}) <= 4
    assert registry.seen(keys, before=1).count() == 200


def test_product_merge_counts_split_and_late_change_batches(spark, tmp_path):
    from minutely.streaming.products import ProductMerge
    changes = spark.read.parquet(f"{data_dir('sf0.001')}/product_changes.parquet")
    seed = products.catalog_dimension(spark.read.parquet(f"{data_dir('sf0.001')}/catalog_rows.parquet"))
    middle = changes.selectExpr("percentile_approx(batch_id, 0.5)").first()[0]
    merge = ProductMerge(spark, str(tmp_path / "m"), seed)
    late, odd = changes.batch_id <= middle, changes.change_id % 2 == 1
    for k, part in enumerate((changes.where(~late & odd), changes.where(~late & ~odd), changes.where(late))):
        merge.apply(part, k)
    expected = products.apply_changes(seed, changes).select(*products.DIM_COLUMNS)
    assert sorted(map(str, merge.dimension().select(*products.DIM_COLUMNS).collect())) == sorted(
        map(str, expected.collect()))


_DAY_FIRST = re.compile(r"(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)")


def _loose_objects(body):
    """(position, object) of a body that is no array: one object, one per line, or the longest complete part of an array."""
    if body.lstrip().startswith("["):
        for end in sorted((m.end() for m in re.finditer("}", body)), reverse=True):
            if (elements := _array(body[:end] + "]")) is not None:
                return list(enumerate(elements))
        return []
    for texts in ([body], [line for line in body.splitlines() if line.strip()]):
        try:
            return list(enumerate([dict(json.loads(t, parse_float=Decimal)) for t in texts]))
        except (ValueError, TypeError):
            continue
    return []


def _recovered(file):
    elements = _array(file.body)
    for pos, e in _loose_objects(file.body) if elements is None else enumerate(elements):
        if not isinstance(e, dict):
            continue
        time = e.get("order_timestamp")
        day_first = _DAY_FIRST.fullmatch(time) if isinstance(time, str) else None
        if elements is not None and not day_first:
            continue
        if day_first:
            e = {**e, "order_timestamp": "{2}-{1}-{0}T{3}:00".format(*day_first.groups())}
        texts = all(isinstance(e.get(c), str | None) for c in ("order_id", "product_name", "category", "region"))
        values, failing = _type(e)
        if texts and not failing and isinstance(e.get("product_id"), str | int | None):
            yield file.file_name, pos, *values


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_recovered_sales_match_python_and_are_appended_once(spark, scale):
    expected = [row for f in _counted(spark, scale) for row in _recovered(f)]
    assert expected
    found = L.rejected_sales_recovery_job(spark, data_dir(scale), run_id=f"recovered-{scale}").collect()
    assert_same_rows(found, expected)
    if scale == "odd":
        assert_same_rows(L.rejected_sales_recovery_job(spark, data_dir(scale), run_id=f"recovered-{scale}").collect(), expected)
        loaded = {(r.file_name, r.file_pos) for r in L.staging_load_job(spark, data_dir(scale)).collect()}
        assert not loaded & {(r.file_name, r.file_pos) for r in found}


def test_only_complete_elements_of_cut_arrays_are_read():
    # Bodies made up for the test.
    cases = {'[{"a": "}]"}, {"b": [{}]}, {"c": {"d": 1}': 2, '[{"a": 1}': 1, '[{"a": 1}, ': 1, "[": 0, '[{"a": 1}, "x\\': 1,
             '[{"a": 1}] x': 0, '[{"a": 1} {"b": 2}': 0, '[{"a": 1}, {"b" 2}, {"c": 3}': 0, '[{"a": 1}, <html>': 0, '[1, {"a": tr': 1,
             '{"a": 1}\n\n{"b": 2}\n': 2, '{\n"a": 1\n}': 1, '{"a": 1}\n[1]': 0, '{"a": NaN}': 0, "<html>": 0, "": 0, " ": 0}
    for body, n in cases.items():
        assert len(recovery.loose_elements(body)) == n, body
    assert recovery.loose_elements(None) == []


def test_uploads_of_one_stored_file_are_parsed_by_several_tasks(spark, tmp_path):
    made_up = spark.range(0, 64, 1, 1).selectExpr(
        "id AS file_id", "concat('f', id) AS file_name", "TIMESTAMP_NTZ '2025-09-01 00:00:00' AS staged_at",
        """concat('["', array_join(transform(sequence(1, 1600), i -> sha2(concat(id, '-', i), 256)), '","'), '"]') AS body""")
    made_up.write.parquet(str(tmp_path / "files"))
    landed = SalesPipeline(spark, str(tmp_path / "pipe")).land_batch(spark.read.parquet(str(tmp_path / "files")), 0)
    assert landed.count() == 64 * 1600
    assert len(list((tmp_path / "pipe" / "landing" / "batch=0").glob("part-*"))) > 1


def test_large_loads_are_written_by_more_tasks_than_the_session_sets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spread, "SORTED_ROWS", 20)
    pipe = SalesPipeline(spark, str(tmp_path))
    pipe.load_facts_batch(read_table(spark, data_dir("sf0.001"), "sale_feed"), 0)
    keys = spark.read.parquet(pipe.fact_keys.table.path)
    assert writing_tasks(spark.read.parquet(pipe.fact.path)) > 8
    assert writing_tasks(keys) > keys.select("bucket").distinct().count()
