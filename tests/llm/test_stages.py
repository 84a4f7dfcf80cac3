"""Test interrupting, resuming and rerunning pipeline stages."""

import pytest

from termloom import Output
from termloom.llm.stages import REPORT_TABLE, run_stages
from termloom.sources.tables import InputError
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import make_documents_df
from tests.stopping import Stop, crash_before_publishing

STAGE_METRIC_COLUMNS = ["stage_no", "stage", "n_docs_in", "n_docs", "n_bytes"]


def make_filter_stages(conditions: dict[str, str], calls: list[str]) -> list[tuple]:
    """Build filter stages that append their name to ``calls`` when they run."""

    def make_stage(name: str):
        def apply_filter(spark, docs_df, folder):
            calls.append(name)
            return docs_df.filter(conditions[name])

        return name, apply_filter

    return list(map(make_stage, conditions))


@pytest.fixture
def folder(spark, tmp_path) -> str:
    make_documents_df(spark, [None, "", "é", "three"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_documents_df(spark, ["item"]).write.parquet(f"{tmp_path}/side.parquet")
    return str(tmp_path)


def test_resume_reruns_only_interrupted_stage(spark, folder):
    output, calls = Output(spark), []
    stages = make_filter_stages(
        {"filled": "text IS NOT NULL", "long": "length(text) > 1"}, calls
    )
    with crash_before_publishing(release_no=2), pytest.raises(Stop):
        run_stages(output, stages, folder, resume=True)
    for _ in range(2):
        assert collect_sorted_rows(
            run_stages(output, stages, folder, resume=True), "doc_id"
        ) == [(3,)]
    assert calls == ["filled", "long", "long"]
    assert collect_sorted_rows(output.read(REPORT_TABLE), *STAGE_METRIC_COLUMNS) == [
        (1, "filled", 4, 3, 7),
        (2, "long", 3, 1, 5),
    ]


def test_resume_rejects_changed_stages_or_input_files(spark, folder):
    output = Output(spark)
    stages = make_filter_stages({"nothing": "false"}, [])
    run_stages(output, stages, folder, ["side"])
    with pytest.raises(InputError, match="began with nothing"):
        run_stages(
            output,
            make_filter_stages({"all": "true"}, []),
            folder,
            ["side"],
            resume=True,
        )
    for table in ("side", "documents"):
        make_documents_df(spark, ["more"]).write.parquet(
            f"{folder}/{table}.parquet", mode="append"
        )
        with pytest.raises(InputError, match="files have changed"):
            run_stages(output, stages, folder, ["side"], resume=True)
        run_stages(output, stages, folder, ["side"])
    assert collect_sorted_rows(output.read(REPORT_TABLE), *STAGE_METRIC_COLUMNS) == [
        (1, "nothing", 5, 0, 0)
    ]


def test_rejects_duplicate_stage_names(spark, folder):
    with pytest.raises(ValueError, match="distinct names"):
        run_stages(Output(spark), make_filter_stages({"all": "true"}, []) * 2, folder)
