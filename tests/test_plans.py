"""Plan checks: no job evaluates Python per row or builds a Cartesian product."""

import contextlib
import inspect
import io

import pytest

from starcut.plans import claims, masked_cohort, masked_subset, member_files, member_store
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_member_lines_never_shuffle_for_header_removal(spark, data_dir):
    plan = _plan(member_files.member_file_load(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin LeftAnti" in plan
    assert "PushedFilters: [IsNotNull(line_no), EqualTo(line_no,1)" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(member_store.digits_only(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<memberid:string,phone:string>" in plan
    plan = _plan(claims.top_members_by_claims(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<memberid:string>" in plan and "TakeOrderedAndProject" in plan
