"""Tests for physical plans, the shared checkpoint folder and the CLI."""

import json
import re
from types import SimpleNamespace

import pytest

from homeledger import cli, runtime, schema
from homeledger.catalog import JOBS
from homeledger.operators.columns import restore_feed_names
from homeledger.operators.enrich import enrich_with_rates
from homeledger.operators.homes import get_home_sales
from homeledger.sources.rates import load_rate_series
from homeledger.sources.tables import load_table
from tests.support import (
    read_csv_rows,
    make_extract_file,
    make_feed_page,
    get_physical_plan,
    make_record,
    rows,
)


@pytest.mark.parametrize(
    "name",
    ["normalize_sales", "sales_flagged", "sales_geo_valid", "recover_lost_dates"],
)
def test_row_level_cleaning_avoids_shuffles_and_python_udfs(spark, sample_dir, name):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(JOBS[name](spark, sample_dir))
    )


@pytest.mark.parametrize(
    "name", ["flag_counts_report", "dropped_columns_report", "raw_column_types"]
)
def test_report_scans_table_once(spark, sample_dir, name):
    assert get_physical_plan(JOBS[name](spark, sample_dir)).count("ReadSchema") == 1


def test_unused_columns_are_pruned(spark, sample_dir):
    plan = get_physical_plan(JOBS["geo_quality_report"](spark, sample_dir))
    assert "ReadSchema: struct<latitude:string,longitude:string>" in plan


def test_filter_column_is_parsed_once(spark, sample_dir):
    sold_df = load_table(spark, sample_dir, "sold_history")
    for result_df in (
        JOBS["sales_geo_valid"](spark, sample_dir),
        get_home_sales(sold_df, "price"),
    ):
        plan = get_physical_plan(result_df)
        assert (
            len(re.findall(r"closeprice#\d+(?: else null)?, \$", plan))
            == plan.count("ReadSchema")
            == 1
        )


def test_enrichment_shuffles_only_the_rates(spark, sample_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = get_physical_plan(
        enrich_with_rates(
            load_table(spark, sample_dir, "sold_history"),
            load_rate_series(spark, sample_dir),
        )
    )
    assert "BroadcastHashJoin" in plan and plan.count("hashpartitioning") == 1


def test_repartitions_only_large_tables_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 10**5, 1, parallelism)
    small_df = spark.range(0, 10, 1, 1)
    single_partition_df = spark.range(0, 10**5, 1, 1)
    assert (
        runtime.repartition_if_needed(partitioned_df) is partitioned_df
        and runtime.repartition_if_needed(small_df) is small_df
    )
    assert (
        runtime.repartition_if_needed(single_partition_df) is not single_partition_df
    ) == (parallelism > 2)


def test_checkpointing_keeps_size_estimate_small_in_iterative_self_join(spark, capsys):
    state_df = spark.range(5)
    for _ in range(4):
        state_df = runtime.checkpoint_as_table(state_df.join(state_df, "id")).frame
    state_df.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (Ki)?B", capsys.readouterr().out)


def test_output_defaults_to_unique_path_in_checkpoint_folder(spark):
    first_path, second_path = (
        runtime.resolve_output_folder(spark, None, "job") for _ in range(2)
    )
    assert first_path != second_path and first_path.startswith(
        runtime.get_checkpoint_folder(spark)
    )


def test_rejects_output_folder_with_unrelated_files(spark, tmp_path, output_dir):
    assert runtime.resolve_output_folder(
        spark, output_dir, "job"
    ) == runtime.resolve_output_folder(spark, output_dir, "job")
    with pytest.raises(FileExistsError):
        runtime.resolve_output_folder(spark, str(tmp_path), "job")


def test_jobs_accept_dataframes_instead_of_input_folder(spark, sample_dir):
    sold_df = load_table(spark, sample_dir, "sold_history")
    job = JOBS["repeat_sale_pairs"]
    assert rows(job(spark, {"sold_history": restore_feed_names(sold_df)})) == rows(
        job(spark, sample_dir)
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_cli_runs_job_with_options(spark, data_folder, output_dir, capsys):
    data_dir = data_folder(sold_history=[make_record(1, closedate="3/5/2025")])
    options = [
        "--output-dir",
        output_dir,
        "--result",
        f"{output_dir}/result",
        "--date-formats",
        "yyyy-M-d",
        "M/d/yyyy",
    ]
    cli.main(["clean_sales", data_dir, *options])
    assert (
        dict(spark.read.parquet(f"{output_dir}/result").collect())["cleaned_rows"] == 1
    )
    assert "geo_valid_rows" in capsys.readouterr().out


def test_chained_cli_jobs_read_upstream_output(spark, data_folder, tmp_path):
    def make_feed_record(key: int | str, price: str) -> dict:
        sale = make_record(key, closeprice=price)
        return {
            schema.FEED_NAMES[name]: str(sale[name])
            for name in schema.get_data_fields(list(sale))
        }

    def run_job(job_name: str, *data_dirs: str, option: str = "--output-dir") -> str:
        cli.main(
            [job_name, *data_dirs, option, str(tmp_path / job_name), "--show", "0"]
        )
        return str(tmp_path / job_name)

    csv_rows = [
        make_feed_record(1, ""),
        *(
            make_feed_record(*sale).values()
            for sale in [(1, "1"), (2, "2"), (2, "20"), ("junk", "4")]
        ),
    ]
    source_dir = data_folder(
        extract_files=[make_extract_file(9, "\n".join(map(",".join, csv_rows)))],
        feed_pages=[
            make_feed_page(
                1,
                json.dumps(
                    {"value": [make_feed_record(1, "100"), make_feed_record(3, "3000")]}
                ),
            )
        ],
        mortgage_rates=[{"observation_date": "2025-03-06", "rate_text": "6.5"}],
    )
    extracted_dir = run_job("extract_sold_months", source_dir)
    consolidated_dir = run_job("consolidate_sold_history", source_dir)
    appended_dir = run_job("append_new_extracts", consolidated_dir, extracted_dir)
    profile_dir = run_job("profile_sold_history", appended_dir)
    cleaned_dir = run_job(
        "clean_sales", run_job("enrich_sales_with_rates", appended_dir, source_dir)
    )
    summary_df = spark.read.parquet(
        run_job("monthly_market_summary", cleaned_dir, source_dir, option="--result")
    )
    assert read_csv_rows(f"{profile_dir}/sold_profile/shape") == [
        {"row_count": "6", "field_count": "82"}
    ]
    assert rows(
        summary_df, "year_month", "sale_count", "volume", schema.RATE_COLUMN
    ) == [("2025-03", 3, 3120, 6.5)]


def test_load_table_does_not_modify_session_config(spark, sample_dir):
    session = spark.newSession()
    session.conf.unset("spark.sql.codegen.hugeMethodLimit")
    original_conf = session.conf.getAll
    load_table(session, sample_dir, "sold_history")
    assert session.conf.getAll == original_conf


def test_every_job_has_a_help_page(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert (
            name in parser.format_help()
            and "positional arguments" in capsys.readouterr().out
        )
