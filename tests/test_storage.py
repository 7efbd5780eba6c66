from collections import Counter
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows
from wearline.errors import MissingInputError, OutputError
from wearline.operators.columns import create_small_df
from wearline.plans import explanation, scoring
from wearline.session import TUNING_SETTINGS, configure_session, preferred
from wearline.sources import incremental
from wearline.sources.incremental import AppendTable, UpsertTable
from wearline.sources.storage import find, get_shared_folder, staged, write_table
from wearline.sources.tables import read_table


def test_staged_writes_to_shared_folder_and_cleans_up_on_error(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(shared_dir.iterdir())
    with pytest.raises(InterruptedError), staged(spark.range(3)) as df:
        assert df.count() == 3 and all(
            str(shared_dir) in path for path in df.inputFiles()
        )
        raise InterruptedError
    assert set(shared_dir.iterdir()) == paths_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(OutputError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_write_table_overwrites_only_its_own_output(spark, tmp_path):
    for n_rows in (3, 2):
        assert write_table(spark.range(n_rows), f"{tmp_path}/ours").count() == n_rows
    spark.range(5).write.parquet(f"{tmp_path}/theirs")
    with pytest.raises(OutputError, match="theirs exists"):
        write_table(spark.range(1), f"{tmp_path}/theirs")
    assert spark.read.parquet(f"{tmp_path}/theirs").count() == 5


def test_configure_session_preserves_user_settings(spark):
    session = spark.newSession()
    user_key = "spark.sql.codegen.hugeMethodLimit"
    session.conf.set(user_key, "12345")
    configure_session(session)
    assert {name: session.conf.get(name) for name in TUNING_SETTINGS} == {
        **TUNING_SETTINGS,
        user_key: "12345",
    }


def test_read_table_does_not_modify_session_config(spark, small_dir):
    session = spark.newSession()
    conf_before = session.conf.getAll
    read_table(session, small_dir, "telemetry")
    assert session.conf.getAll == conf_before


@pytest.mark.parametrize(
    "job",
    [scoring.align_features, explanation.shap_global],
    ids=lambda job: job.__name__,
)
def test_jobs_without_intercept_require_only_model_features(
    spark, small_dir, tmp_path, job
):
    (tmp_path / "model_features.parquet").symlink_to(
        f"{small_dir}/model_features.parquet"
    )
    assert_same_rows(job(spark, small_dir, model_dir=tmp_path), job(spark, small_dir))


def test_append_is_idempotent_and_ignores_uncommitted_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        table.read()
    for batch_id in (0, 1, 1):
        table.append(spark.range(2), batch_id)
    (tmp_path / "batch=2").mkdir()
    assert (table.batches(), table.read().count(), table.read(before=1).count()) == (
        [0, 1],
        4,
        2,
    )


@pytest.mark.parametrize("batches_per_snapshot", [2, 50])
def test_upsert_keeps_latest_row_per_key_with_or_without_snapshots(
    spark, tmp_path, batches_per_snapshot
):
    table = UpsertTable(spark, str(tmp_path), ["id"], batches_per_snapshot)
    expected = {}
    for batch_id, ids in zip(
        [0, 1, 2, 9, 10], [range(3), range(2, 4), range(0), range(1, 3), range(2, 5)]
    ):
        previous = expected
        expected = expected | dict.fromkeys(ids, batch_id)
        table.upsert(
            spark.range(ids.start, ids.stop).selectExpr("id", f"{batch_id} AS version"),
            batch_id,
        )
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert dict(table.read(before=10).collect()) == previous
    assert bool(list(tmp_path.glob("snapshot=*"))) == (batches_per_snapshot == 2)


def test_small_upsert_does_not_compact_large_table(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], batches_per_snapshot=2)
    table.upsert(spark.range(100_000), 0)
    table.upsert(spark.range(1), 1)
    assert not list(tmp_path.glob("snapshot=*"))


def test_read_does_not_list_compacted_batches(spark, tmp_path, monkeypatch):
    table = UpsertTable(spark, str(tmp_path), ["id"], batches_per_snapshot=2)
    listed_paths = []
    for batch_id in range(7):
        table.upsert(spark.range(batch_id, batch_id + 1), batch_id)

    def find_spy(*args):
        listed_paths.extend(paths := find(*args))
        return paths

    monkeypatch.setattr(incremental, "find", find_spy)
    assert table.read().count() == 7
    assert listed_paths == [f"file:{tmp_path}/since=5/batch=6/_SUCCESS"]


def test_uncommitted_snapshot_is_ignored(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), ["id"], batches_per_snapshot=2, merge={"n": "sum(n)"}
    )
    for batch_id in range(5):
        table.upsert(spark.range(batch_id + 1).selectExpr("id", "1L AS n"), batch_id)
        if batch_id == 3:
            (tmp_path / "snapshot=3/_SUCCESS").unlink()
    assert sorted(table.read().collect()) == [(0, 5), (1, 4), (2, 3), (3, 2), (4, 1)]


@pytest.mark.parametrize("batches_per_snapshot", [2, 50])
def test_read_by_day_prunes_other_partitions(spark, tmp_path, batches_per_snapshot):
    table = UpsertTable(
        spark, str(tmp_path / "table"), ["id"], batches_per_snapshot, dated_by="at"
    )
    conf_before = spark.conf.getAll
    for batch_id, id_range in enumerate([(0, 40), (0, 20), (1, 2)]):
        df = spark.range(*id_range).selectExpr(
            "id", "DATE '2024-01-01' + int(id) AS at", f"{batch_id} AS version"
        )
        table.upsert(df, batch_id)
    pruned_df = table.read(
        days=["2024-01-02", "2024-01-03", "2024-01-31", "2030-01-01"]
    )
    assert sorted(pruned_df.select("id", "version").collect()) == [
        (1, 2),
        (2, 1),
        (30, 0),
    ]
    assert {Path(path).parent.name[-2:] for path in pruned_df.inputFiles()} == {
        "02",
        "03",
        "31",
    }
    assert (
        table.read(days=[]).columns == pruned_df.columns
        and table.read(days=[]).isEmpty()
    )
    assert table.read().count() == 40 and spark.conf.getAll == conf_before


def make_daily_counts(spark, days):
    """Build one row with n = 1 for each given day of January. A day of None gets a null date."""
    df = create_small_df(spark, [(day,) for day in days], "number int")
    return df.selectExpr(
        "coalesce(number, 0) AS id", "make_date(2024, 1, number) AS at", "1L AS n"
    )


def make_counts_table(spark, table_dir):
    merge_exprs = {"at": "min(at)", "n": "sum(n)"}
    return UpsertTable(
        spark,
        str(table_dir),
        ["id"],
        batches_per_snapshot=2,
        dated_by="at",
        merge=merge_exprs,
    )


def test_snapshot_rewrites_only_changed_partitions(spark, tmp_path):
    table = make_counts_table(spark, tmp_path)
    expected = Counter()
    batch_days = {
        0: [None, *range(1, 21)],
        10: [21],
        20: [22],
        30: [3, 22],
        40: [None, 23],
        50: [24],
        60: [3, 24],
    }
    for batch_id, days in batch_days.items():
        previous = expected
        expected = expected + Counter(day or 0 for day in days)
        table.upsert(make_daily_counts(spark, days), batch_id)
    assert sorted(table.read().select("id", "n").collect()) == sorted(expected.items())
    assert sorted(table.read(before=60).select("id", "n").collect()) == sorted(
        previous.items()
    )
    assert [
        len(list(tmp_path.glob(f"snapshot={batch_id}/day=*")))
        for batch_id in (10, 30, 50)
    ] == [22, 2, 3]
    read_dirs = {
        str(Path(path).parents[1]).rpartition("/")[2]
        for path in table.read(days=["2024-01-03"]).inputFiles()
    }
    assert read_dirs == {"snapshot=30", "batch=60"} and table.batches() == [50, 60]


def test_partitioned_compaction_tolerates_interruption_and_replay(spark, tmp_path):
    table = make_counts_table(spark, tmp_path)
    for batch_id, days in [(0, [1, 2]), (1, [2]), (1, [2]), (2, [3]), (3, [1])]:
        table.upsert(make_daily_counts(spark, days), batch_id)
    (tmp_path / "snapshot=3/_SUCCESS").unlink()
    assert sorted(table.read().select("id", "n").collect()) == [(1, 2), (2, 2), (3, 1)]
    table.upsert(make_daily_counts(spark, [3]), 4)
    assert sorted(table.read().select("id", "n").collect()) == [
        (1, 2),
        (2, 2),
        (3, 2),
    ] and table.batches() == [4]


def test_compaction_drops_expired_partitions(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), batches_per_snapshot=1, dated_by="at")
    for batch_id, (days, retained_days) in enumerate(
        [([1, 2, 3], [2, 3]), ([1, 4], [3, 4]), ([5], [])]
    ):
        table.append(make_daily_counts(spark, days), batch_id)
        table.compact(batch_id, [f"2024-01-0{day}" for day in retained_days])
        assert sorted(row.id for row in table.read().collect()) == retained_days


def test_preferred_settings_persist_until_last_context_exits_and_respect_user_config(
    spark,
):
    key = "spark.sql.files.minPartitionNum"
    first, second = (
        preferred(spark, {key: "7", "spark.sql.shuffle.partitions": "99"})
        for _ in range(2)
    )
    with ExitStack() as stack:
        with first:
            stack.enter_context(second)
        assert (
            spark.conf.get(key),
            spark.conf.get("spark.sql.shuffle.partitions"),
        ) == ("7", "4")
    assert spark.conf.get(key, None) is None
