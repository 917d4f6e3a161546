"""End-to-end tests of the jobs through the CLI. The malformed input lines are synthetic."""

import re
from unittest.mock import Mock

import pytest

from farflung.jobs import class_count, clustering, diversity
from farflung.jobs.cli import main
from farflung.plans.checkpoints import materialize, get_checkpoint_dir
from farflung.settings import Limit
from farflung.sources.files import list_visible_names
from farflung.sources.store import Store
from tests import brute_force as plain
from tests.helpers import assert_rows, make_df, get_physical_plan, generate_points

RECTANGLE_CSV = "0,0,1\n6,0,1\n6,8,1\n0,8,1\n3,4,1\n0,0,1\nx,y,z\n"
POINTS_SCHEMA = "point_id bigint, vec array<double>"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command and return its stdout lines. FILE is a placeholder for a file with the given content."""

    def run_command(command: str, content: str = "") -> list[str]:
        (tmp_path / "input.txt").write_text(content)
        main(
            [
                str(tmp_path / "input.txt") if arg == "FILE" else arg
                for arg in command.split()
            ]
        )
        return [
            re.sub(r"\d+ ms", "N ms", line)
            for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


@pytest.mark.parametrize("mode", ["direct", "random-keys", "partitions"])
def test_word_stats(run, mode):
    output = run(f"word-stats 3 FILE --mode {mode}", "a a bcde\n\n  \nbcdefg\n")
    assert output == ["Documents: 4", "Distinct words: 4", "Average word length: 2"]


@pytest.mark.parametrize("mode", ["partitions", "buckets"])
def test_class_count(run, mode):
    records = "0 pear\n1 fig\n2 pear\n3 fig\n4 plum\n5 maxPartitionSize\nid class\n"
    assert run(f"class-count 2 FILE --mode {mode}", records) == [
        "Partitions: 2",
        "Malformed lines: 1",
        "Class counts:",
        "  fig: 2",
        "  maxPartitionSize: 1",
        "  pear: 2",
        "  plum: 1",
        "Most frequent class: fig (2)",
        "Largest partition: 3",
    ]


def test_class_count_reads_input_once(run, monkeypatch):
    read_spy = Mock(wraps=class_count.read_lines)
    materialize_spy = Mock(wraps=materialize)
    monkeypatch.setattr(class_count, "read_lines", read_spy)
    monkeypatch.setattr(class_count, "materialize", materialize_spy)
    assert "Malformed lines: 1" in run("class-count 2 FILE", "1 fig\noops\n")
    plan = get_physical_plan(materialize_spy.call_args.args[0])
    assert (
        read_spy.call_count == materialize_spy.call_count == plan.count("FileScan") == 1
        and "InMemoryRelation" not in plan
    )


@pytest.mark.parametrize("command", ["diameter FILE 2", "diversity FILE 2 2"])
def test_point_jobs_clean_up_checkpoints(spark, run, command):
    before = list_visible_names(spark, get_checkpoint_dir(spark))
    run(command, RECTANGLE_CSV)
    assert list_visible_names(spark, get_checkpoint_dir(spark)) == before


def test_isolate(spark, run, tmp_path):
    rows = [
        (1, [0.0, 0.0], "a"),
        (2, [3.0, 4.0], None),
        (3, [9.0, 4.0], "c"),
        (4, [1.0], "d"),
    ]
    make_df(spark, rows, f"{POINTS_SCHEMA}, note string").write.parquet(
        str(tmp_path / "table")
    )
    output = run(f"isolate {tmp_path}/table {tmp_path}/out 5 1")
    assert [line.rpartition(" ")[2] for line in output] == ["2", "1", "1", "5.0"]
    assert_rows(Store(spark, str(tmp_path / "out")).read("kept"), rows[:2])
    assert_rows(Store(spark, str(tmp_path / "out")).read("quarantine"), [(*rows[2], 0)])


@pytest.mark.parametrize(
    ("command", "lines"),
    [
        (
            "delegates {} 4 1 --dim 2",
            ["Coreset points: 5", "Picks: 4", "Average distance: 6.0"],
        ),
        ("thin {} 2/5", ["Points: 5", "Centers: 2 of at most 2", "Radius: 1.0"]),
        (
            "space {} 1.0 --seed 3",
            ["Points: 5", "Centers: 2 over 1.0 apart", "Radius: 1.0"],
        ),
        (
            "density {} 1.0 2",
            ["Clusters: 1", "Core points: 3", "Border points: 0", "Noise: 2"],
        ),
    ],
)
def test_point_table_jobs_print_expected_summary(spark, run, tmp_path, command, lines):
    vectors = [[0.0, 0.0], [0.0, 0.0], [1.0, 0.0], [9.0, 0.0], [9.0, 0.0], None]
    make_df(spark, enumerate(vectors), POINTS_SCHEMA).write.parquet(
        f"{tmp_path}/points"
    )
    assert run(command.format(f"{tmp_path}/points {tmp_path}/out")) == lines


def test_diameter(run):
    output = run("diameter FILE 6", RECTANGLE_CSV)
    assert output[:3] == ["Points: 6", "Malformed lines: 1", "k: 6"]
    assert output[3:] == [
        "Diameter, exact: 10.0 (N ms)",
        "Diameter, sampled: None (N ms)",
        "Diameter, k-center: 10.0 (N ms)",
    ]


def test_diversity(run):
    assert run("diversity FILE 4 2", RECTANGLE_CSV) == [
        "Points: 6",
        "Malformed lines: 1",
        "k: 4",
        "L: 2",
        "Start-up: N ms",
        "Coreset of 6 points: N ms",
        "Selection of 4 points: N ms",
        "Average distance: 8.0",
    ]


def test_diversity_fails_on_wrong_solution_size(run, monkeypatch):
    select = diversity.select_from_coreset
    monkeypatch.setattr(
        diversity, "select_from_coreset", lambda *args: select(*args).limit(1)
    )
    with pytest.raises(RuntimeError, match="picked 1 of 6"):
        run("diversity FILE 4 2", RECTANGLE_CSV)


@pytest.mark.parametrize(
    "command",
    [
        "word-stats 2 FILE",
        "class-count 2 FILE",
        "diameter FILE 2",
        "diversity FILE 2 2",
    ],
)
def test_empty_file_produces_report(run, command):
    assert run(command)


@pytest.mark.parametrize(
    "command", ["class-count 2 FILE", "diameter FILE 2", "diversity FILE 2 2"]
)
def test_strict_mode_fails_and_reports_malformed_line(run, capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        run(f"{command} --strict", "oops\n")
    assert exc_info.value.code == 1
    assert "'oops'" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command",
    [
        "",
        "word-stats FILE",
        "class-count x FILE",
        "diameter FILE 0",
        "diversity FILE 2",
    ],
)
def test_invalid_arguments_print_usage(run, capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        run(command)
    assert exc_info.value.code == 2
    assert capsys.readouterr().err.startswith("usage: farflung")


def test_ingest(run, tmp_path):
    assert run(f"ingest points FILE {tmp_path}/out", RECTANGLE_CSV) == [
        f"Rows stored under {tmp_path}/out: 6"
    ]


def test_merge(spark, run, tmp_path):
    make_df(spark, [(3, "a"), (1, "a")], "load_no int, text string").write.parquet(
        str(tmp_path / "table")
    )
    assert run(f"merge word-counts {tmp_path}/table {tmp_path}/out") == [
        "Loads applied so far: [1, 3]"
    ]


def test_merge_and_search_index(spark, run, tmp_path):
    points = [(1, 1, [0.0]), (1, 2, [5.0]), (2, 3, [6.0])]
    make_df(spark, points, f"load_no int, {POINTS_SCHEMA}").write.parquet(
        table_path := f"{tmp_path}/table"
    )
    assert run(f"merge index {table_path} {tmp_path}/index --k 1 --dim 1") == [
        "Loads applied so far: [1, 2]"
    ]
    run(f"search {tmp_path}/index {table_path} {tmp_path}/out 1 --others-only --dim 1")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        [(1, 1, 2, 5.0), (2, 1, 3, 1.0), (3, 1, 2, 1.0)],
    )


@pytest.mark.parametrize(
    ("command", "rows"),
    [("k-center {0} {1} 1 --dim 1", 1), ("assign {0} {1} {0} --dim 1", 2)],
)
def test_stream(spark, run, tmp_path, command, rows):
    points = make_df(
        spark, [(1, 1, [0.0]), (2, 2, [5.0])], f"id bigint, {POINTS_SCHEMA}"
    )
    points.write.parquet(str(tmp_path / "inbox"))
    output = run("stream " + command.format(tmp_path / "inbox", tmp_path / "out"))
    assert output == [f"Rows stored under {tmp_path}/out: {rows}"]


def test_report(run, sample_folder, tmp_path):
    assert run(f"report bucket_skew_sweep {sample_folder} {tmp_path}/out") == [
        f"Rows stored under {tmp_path}/out: 6"
    ]


def test_help_includes_report_descriptions(run, capsys):
    with pytest.raises(SystemExit):
        run("report --help")
    assert (
        "  most_frequent_class: The class with the most records."
        in capsys.readouterr().out.splitlines()
    )


def test_cluster(spark, run, tmp_path):
    make_df(spark, [(1, [0.0]), (2, [5.0]), (3, None)], POINTS_SCHEMA).write.parquet(
        str(tmp_path / "table")
    )
    output = run(f"cluster {tmp_path}/table {tmp_path}/out 4 --dim 1")
    assert output == [
        "Points: 2",
        "Rows with a bad vec: 1",
        "Centers: 2, of which 0 from an earlier run",
    ]
    assert_rows(Store(spark, str(tmp_path / "out")).read("quarantine"), [(3, None)])


def test_clustering_resumes_only_when_input_is_unchanged(
    spark, tmp_path, set_limits, monkeypatch
):
    set_limits({Limit.BLOCK_ROWS: 40})
    points = generate_points("cloud", 500, 2)
    output_path = str(tmp_path)
    commit = Store.commit
    points_df = make_df(spark, points.items(), POINTS_SCHEMA)

    def commit_and_crash(store, **metadata):
        commit(store, **metadata)
        raise OSError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped on purpose"
    ):
        patch.setattr(Store, "commit", commit_and_crash)
        clustering.run(points_df, output_path, k=8, dim=2)
    saved_count = Store(spark, output_path).read("progress").count()
    assert 1 < saved_count < 8 and "memberships" not in Store(spark, output_path)

    report = clustering.run(points_df, output_path, k=8, dim=2)
    centers = list(plain.k_center(points, 8))
    nearest = plain.nearest(points, [points[center] for center in centers])
    assert f"Centers: 8, of which {saved_count} from an earlier run" in report.lines()
    assert_rows(
        report.table,
        [
            (point_id, centers[idx], idx + 1, dist)
            for point_id, (idx, dist) in nearest.items()
        ],
    )
    assert_rows(
        Store(spark, output_path).read("centers").select("id", "gap"),
        plain.k_center(points, 8).items(),
    )
    assert (
        "Centers: 2, of which 0 from an earlier run"
        in clustering.run(points_df.limit(9), output_path, k=2, dim=2).lines()
    )


def test_crash_during_membership_write_preserves_centers(spark, tmp_path, monkeypatch):
    points_df = make_df(spark, generate_points("cloud", 500, 2).items(), POINTS_SCHEMA)
    replace = Store.replace

    def crash_on_membership_write(store, table, *args):
        if table == "memberships":
            raise OSError("stopped on purpose")
        return replace(store, table, *args)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped on purpose"
    ):
        patch.setattr(Store, "replace", crash_on_membership_write)
        clustering.run(points_df, str(tmp_path), k=24, dim=2)
    monkeypatch.delattr(clustering, "traverse")
    report = clustering.run(points_df, str(tmp_path), k=24, dim=2)
    assert (
        "Centers: 24, of which 24 from an earlier run" in report.lines()
        and report.table.count() == 500
    )
