"""Streaming results must match a batch run regardless of batching, arrival order and restarts."""

import random
from contextlib import contextmanager
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from lotledger import schemas
from lotledger.operators.upserts import drop_version_columns
from lotledger.plans.catalogue.store import CatalogueStore, MixedModesError
from lotledger.rules.catalogue import FEEDS, SUPPLIER_FEED
from lotledger.sinks.files import move_named_files
from lotledger.streaming import errors, feeds, queries, registry
from lotledger.streaming.runner import read_parquet_stream
from lotledger.streaming.unpaired import UnpairedRowMonitor
from tests import samples
from tests.brute_force import Catalogue
from tests.helpers import (
    Stop,
    utc_timestamp,
    to_multiset,
    make_df,
    write_landing_file,
    run_duckdb_query,
    stopping_at,
    read_parquet_rows,
    collect_tuples,
)


class FileStreamSource:
    """A Parquet folder read as a stream, one file per micro-batch."""

    def __init__(self, spark, folder, schema: str):
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema

    def deliver(self, rows) -> None:
        df = make_df(self.spark, self.schema, rows) if isinstance(rows, list) else rows
        df.coalesce(1).write.mode("append").parquet(self.folder)

    def stream(self):
        return read_parquet_stream(
            self.spark, self.folder, self.schema, files_per_batch=1
        )


@contextmanager
def stream_stopping_at(table, after_write: bool = False):
    with stopping_at(table, after_write), pytest.raises(
        (Stop, StreamingQueryException)
    ) as exc_info:
        yield
    assert exc_info.type is Stop or exc_info.match("Stop")


def run_with_restart(
    spark, tmp_path, schema, batches, job, target, failing_table=None
) -> None:
    """Run the job on each batch, injecting a failure after a write so the second is replayed."""
    source = FileStreamSource(spark, tmp_path / "inbox", schema)
    checkpoint = str(tmp_path / "checkpoint")
    for batch_index, rows in enumerate(batches):
        source.deliver(rows)
        if batch_index == 1:
            with stream_stopping_at(failing_table or target, after_write=True):
                job(source.stream(), target, checkpoint)
        job(source.stream(), target, checkpoint)


def split_round_robin(rows: list, num_batches: int = 3) -> list[list]:
    random.Random(7).shuffle(rows)
    return [rows[start::num_batches] for start in range(num_batches)]


@pytest.mark.parametrize(
    ("name", "make_table", "job"),
    [
        ("stream_error_kpi", errors.kpi_table, errors.count_errors),
        ("stream_error_episodes", errors.episodes_table, errors.track_episodes),
    ],
)
def test_error_log_streams_handle_out_of_order_rows(
    spark, odd_dir, tmp_path, name, make_table, job
):
    table = make_table(spark, tmp_path / "table")
    batches = split_round_robin(read_parquet_rows(odd_dir, "error_log"))
    run_with_restart(spark, tmp_path, schemas.ERROR_LOG, batches, job, table)
    assert to_multiset(table.read()) == to_multiset(
        run_duckdb_query(odd_dir, name).to_pylist()
    )


def test_late_row_merges_two_episodes(spark, tmp_path):
    episodes_df = errors.episodes_table(spark, tmp_path).read()
    for days, expected_count in (([1, 1, 2, 4], 2), ([3, 1], 1)):
        log_df = samples.error_log(
            spark, [{"created_at": f"2024-01-0{day}"} for day in days]
        )
        episodes_df = errors.extend_episodes(episodes_df, log_df)
        assert episodes_df.count() == expected_count
    assert collect_tuples(episodes_df) == [
        ("Acme", date(2024, 1, 1), date(2024, 1, 4), 6)
    ]


def test_new_errors_are_deduplicated_keeping_first_occurrence(spark, odd_dir, tmp_path):
    table = errors.get_new_errors_table(spark, tmp_path / "table")
    batches = split_round_robin(run_duckdb_query(odd_dir, "classified_log").to_pylist())
    run_with_restart(
        spark, tmp_path, schemas.ERROR_LOG, batches, errors.raise_new_errors, table
    )
    new_errors_df = table.read().drop("raised_at")
    expected = {}
    for batch in batches:
        for row in sorted(batch, key=lambda row: row["row_id"]):
            expected.setdefault((row["trace_id"], row["error_message"]), row)
    assert to_multiset(new_errors_df) == to_multiset(
        [row[name] for name in new_errors_df.columns]
        for key, row in expected.items()
        if None not in key
    )
    replayed_df = queries.stream_new_errors(spark, odd_dir)
    assert to_multiset(replayed_df.select(new_errors_df.columns[:3])) == to_multiset(
        new_errors_df.select(new_errors_df.columns[:3])
    )


def test_registry_stream_handles_out_of_order_and_duplicate_pages(
    spark, odd_dir, tmp_path
):
    table = registry.get_listings_table(spark, tmp_path / "table")
    batches = split_round_robin(read_parquet_rows(odd_dir, "registry_pages") * 2)
    job = registry.track_listings
    run_with_restart(spark, tmp_path, schemas.REGISTRY_PAGES, batches, job, table)
    master_df = spark.read.parquet(f"{odd_dir}/product_master.parquet")
    expected = run_duckdb_query(odd_dir, "stream_registry_status").to_pylist()
    assert to_multiset(
        registry.get_current_statuses(master_df, table.read())
    ) == to_multiset(expected)


def test_late_files_never_overwrite_newer_values(spark, odd_dir, tmp_path):
    store = CatalogueStore(spark, tmp_path / "store")
    files = read_parquet_rows(odd_dir, "landing_files")
    batches = split_round_robin(files)
    job = feeds.load_arriving_files
    run_with_restart(
        spark, tmp_path, schemas.LANDING_FILES, batches, job, store, store.quarantine
    )
    model = Catalogue().load(files)
    for feed in FEEDS:
        base_df = drop_version_columns(store.base[feed].read())
        assert to_multiset(base_df) == to_multiset(model.feed_rows(model.base, feed))
    assert max(to_multiset(store.quarantine.read()).values()) == 1
    expected = model.feed_rows(model.base, SUPPLIER_FEED)
    assert to_multiset(queries.stream_feed_ingest(spark, odd_dir)) == to_multiset(
        expected
    )


def test_merge_rounds_span_batches_and_restarts(spark, tmp_path):
    store = CatalogueStore(spark, tmp_path / "store")
    files = samples.make_files_for_two_merges()
    batches = [files[:1], files[1:4], files[4:]]
    job = feeds.merge_arriving_files
    run_with_restart(
        spark, tmp_path, schemas.LANDING_FILES, batches, job, store, store.waiting
    )
    assert to_multiset(store.master.read()) == to_multiset(
        Catalogue().load(files).master_rows()
    )
    assert collect_tuples(
        store.staging[SUPPLIER_FEED].read().select("nom_fournisseur")
    ) == [("Late",)]


def test_stream_paired_merge_includes_files_from_all_days(spark, odd_dir):
    master_rows, files = (
        read_parquet_rows(odd_dir, name) for name in ("product_master", "landing_files")
    )
    expected = Catalogue(master_rows).load(files).master_rows()
    assert to_multiset(queries.stream_paired_merge(spark, odd_dir)) == to_multiset(
        expected
    )


def test_archives_loaded_files_and_leaves_failed_files_in_landing(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    backup_dir = tmp_path / "backup"
    valid_files = {
        "FOURNISSEUR 100% [1].csv": samples.make_supplier_file(1, ("1", "Acme"))[
            "content"
        ],
        "fournisseur 12:30.csv": samples.make_supplier_file(2, ("2", "Bolt"))[
            "content"
        ],
    }
    invalid_files = {"PRODUIT_empty.csv": b"", "notes.csv": b"a;b"}
    landing_dir.mkdir()
    for name, content in (valid_files | invalid_files).items():
        (landing_dir / name).write_bytes(content)
    store = CatalogueStore(spark, tmp_path / "store")

    def run_job():
        feeds.load_and_archive(
            str(landing_dir), str(backup_dir), store, str(tmp_path / "checkpoint")
        )

    def move_then_fail(*args):
        move_named_files(*args)
        raise Stop

    with stream_stopping_at(store.base[SUPPLIER_FEED]):
        run_job()
    assert list(backup_dir.iterdir()) == []
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        patch.setattr(feeds, "move_named_files", move_then_fail)
        run_job()
    run_job()
    run_job()
    assert {
        path.name: path.read_bytes() for path in backup_dir.iterdir()
    } == valid_files
    assert {
        path.name: path.read_bytes() for path in landing_dir.iterdir()
    } == invalid_files
    assert store.base[SUPPLIER_FEED].read().count() == 2
    assert to_multiset(
        store.quarantine.read().select("file_name", "reason")
    ) == to_multiset(
        [("PRODUIT_empty.csv", "unreadable"), ("notes.csv", "unknown_kind")]
    )

    name = "fournisseur 12:30.csv"
    write_landing_file(
        landing_dir / name,
        samples.make_supplier_file(3, ("3", "Bolt"))["content"],
        utc_timestamp(31),
    )
    run_job()
    assert (backup_dir / name).read_bytes() == valid_files[name]
    assert (backup_dir / "20240131T000000.000000Z" / name).exists()
    assert store.base[SUPPLIER_FEED].read().count() == 3
    with pytest.raises(MixedModesError):
        feeds.merge_landing_folder(str(landing_dir), store, str(tmp_path / "other"))


def test_unpaired_row_alerts_fire_only_after_timeout(spark, tmp_path):
    monitor = UnpairedRowMonitor(spark, tmp_path / "monitor")
    sources = {
        feed: FileStreamSource(
            spark, tmp_path / feed.name, schemas.build_feed_schema(feed)
        )
        for feed in FEEDS
    }

    def run_and_collect_alerts(*feed_batches: dict) -> list[str]:
        for source, timestamps_by_key in zip(sources.values(), feed_batches):
            source.deliver(
                [
                    (1, "feed.csv", timestamp, key)
                    for key, timestamp in timestamps_by_key.items()
                ]
            )
        streams = {feed: source.stream() for feed, source in sources.items()}
        monitor.watch(streams, str(tmp_path / "checkpoint"))
        return sorted(
            key
            for (key,) in collect_tuples(monitor.alerts.read().select("ref_produit"))
        )

    deadline = utc_timestamp(4)
    after_deadline = utc_timestamp(4) + timedelta(microseconds=1)
    pending_rows = dict.fromkeys(["on time", "too late", None], utc_timestamp(1))
    assert run_and_collect_alerts(pending_rows, {"early": deadline}) == []
    with stream_stopping_at(monitor.alerts):
        run_and_collect_alerts({}, {"on time": deadline, "too late": after_deadline})
    assert run_and_collect_alerts({"early": utc_timestamp(7)}, {}) == ["too late"]
    monitor.finish()
    assert to_multiset(
        monitor.alerts.read().select("feed", "ref_produit")
    ) == to_multiset([("supplier", "too late"), ("product", "too late")])
    run_and_collect_alerts({"after the end": utc_timestamp(8)}, {})
    monitor.finish()
    monitor.finish()
    assert monitor.alerts.read().filter("ref_produit = 'after the end'").count() == 1
