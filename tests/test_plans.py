"""Plan shape: filters reach the scan, no Cartesian products, no row-at-a-time Python."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from reelsync.plans import catalogue, sync
from tests.conftest import data_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_change_filter_is_pushed_to_the_scan(spark):
    text = plan_text(catalogue.modified_since_films(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(modified), GreaterThan(modified," in text


def test_document_plan_prunes_columns_and_has_no_python(spark):
    text = plan_text(catalogue.film_documents(spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "ReadSchema: struct<film_work_id:string,person_id:string,role:string>" in text
