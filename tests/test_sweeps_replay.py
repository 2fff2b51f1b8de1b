"""Catalog sweeps, replays of stored sweeps, the scheduled serving load, its
reconciliation, and the tapped streams."""

import json
from collections import Counter

import pytest

from aerolens import schemas
from aerolens.plans import serving
from aerolens.sources.catalog import read_catalog_csv
from aerolens.sources.tables import read_table


def test_catalog_ids_do_not_depend_on_row_order(spark, tmp_path):
    lines = ['Oslo,Norway,59.9,10.7', '"Paris, Texas",USA,33.6,-95.5', 'Oslo,Norway,59.9,10.7', ',Norway,,']
    ids = []
    for name, order in (("a", lines), ("b", lines[::-1])):
        (tmp_path / f"{name}.csv").write_text("\n".join(["name,country_name,latitude,longitude", *order]) + "\n")
        rows = read_catalog_csv(spark, str(tmp_path / f"{name}.csv")).collect()
        assert len({r.location_id for r in rows}) == len(lines)
        ids.append(sorted((r.location_id, r.name or "") for r in rows))
    assert ids[0] == ids[1]


def test_scheduled_load_and_reconciliation(spark, small_dir):
    sent = []
    report = {r.table_name: r for r in serving.serving_tables_load(
        spark, small_dir, lambda rows, table, batch_id: sent.append((table, rows.count()))).collect()}
    for table, source in (("weather_aqi_data", "weather_summaries"), ("aqi_data", "air_summaries")):
        r = report[table]
        assert r.messages == read_table(spark, small_dir, source).count() == r.loaded + r.quarantined
    again = {r.table_name: r for r in serving.serving_tables_load(spark, small_dir).collect()}
    assert again == report

    def counts(df):
        return Counter(tuple(r[c] for c in schemas.AIR_FIELDS) for r in df.collect())

    loaded = counts(serving.load_air_serving(spark, small_dir))
    fresh = counts(serving.air_quality_end_to_end(spark, small_dir))
    city, created = schemas.AIR_FIELDS.index("city"), schemas.AIR_FIELDS.index("created_at")
    expected = {}
    for side, (own, other) in enumerate(((loaded, fresh), (fresh, loaded))):
        for row, n in own.items():
            key = (row[city], row[created] and row[created].date())
            sums = expected.setdefault(key, [0, 0, 0, 0])
            sums[side] += n
            sums[3 - side] += max(n - other[row], 0)
    got = {(r.city, r.day): [r.loaded, r.recomputed, r.missing, r.surplus]
           for r in serving.serving_table_reconcile(spark, small_dir).collect()}
    assert got == expected
