from ebbline import Warehouse, cli
from ebbline.plans.hooks import keep_latest
from tests.support import (
    ALL_STEP_IDS,
    to_multiset,
    ids,
    policy_frame,
    policy_row,
    steps,
)

latest_per_stage = keep_latest(["stage"], "changed_at")


def test_dry_run_preflight_run_and_resume(spark, tmp_path, capsys):
    hook_rules = {"ARCHV_DTL": {"ARCHVL_PROC": "latest"}}
    policies_df = policy_frame(
        spark,
        policy_row(1, "a"),
        policy_row(2, "b", hook_rules),
        policy_row(3, "absent"),
    )
    policies_df.write.parquet(f"{tmp_path}/policies")
    steps(spark).write.parquet(f"{tmp_path}/steps")
    db_args = ["--database", "command_line"]
    setup_args = [
        "--location",
        f"{tmp_path}/site",
        "--policies",
        f"{tmp_path}/policies",
    ]
    copy_args = ["--copy", f"a={tmp_path}/steps", "--copy", f"b={tmp_path}/steps"]
    as_of_args = ["--as-of", "2024-12-31 12:00"]

    assert (
        cli.main(
            [
                "dry-run",
                *db_args,
                *setup_args,
                *copy_args,
                *as_of_args,
                "--output",
                f"{tmp_path}/due",
            ]
        )
        == 0
    )
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/due").filter("policy_id = 1")
    ) == to_multiset([(1, 10, 6, 2)])
    assert cli.main(["preflight", *db_args, "--output", f"{tmp_path}/verdicts"]) == 0
    preflight_df = spark.read.parquet(f"{tmp_path}/verdicts")
    assert dict(preflight_df.collect()) == {1: "READY", 2: "HOOK", 3: "SOURCE_MISSING"}
    assert cli.main(["resume", "night", *db_args]) == cli.EXIT_REJECTED
    assert (
        cli.main(["run", "night", *db_args, *as_of_args, "--minutes", "0"])
        == cli.EXIT_INCOMPLETE
    )
    hook_args = ["--hook", f"latest={__name__}:latest_per_stage"]
    assert cli.main(["resume", "night", *db_args, *hook_args]) == cli.EXIT_POLICY_FAILED

    assert "SOURCE_MISSING" in capsys.readouterr().out
    get_table = Warehouse(spark, "command_line").table
    assert (ids(get_table("a")), ids(get_table("b"))) == ([1, 2, 7, 10], [1, 7, 10])
    assert ids(spark.read.parquet(f"{tmp_path}/steps")) == ALL_STEP_IDS


def test_runs_builtin_job(spark, data_dir, capsys):
    assert cli.main(["job", "tier_summary", str(data_dir / "sf0.001")]) == 0
    assert "event_rows" in capsys.readouterr().out
