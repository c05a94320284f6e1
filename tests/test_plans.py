"""Physical-plan properties that matter at scale."""

from holdfast.operators import allocation
from holdfast.plans import assignment, design


def _plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def _indent(line: str) -> int:
    return len(line) - len(line.lstrip(" :+-"))


def _single_partition_inputs_are_aggregated(lines: list[str]) -> bool:
    """Every single-partition exchange reads aggregated rows, never units straight from a scan."""
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        depth = _indent(line)
        for below in lines[i + 1 :]:
            if _indent(below) <= depth:
                break
            if "Aggregate" in below:
                break
            if "Scan" in below:
                return False
    return True


def test_hash_runs_only_on_new_units(spark, small_dir):
    hashed = allocation.with_split_hash(assignment.new_keyed(spark, small_dir))
    lines = _plan(hashed)
    udf = next(i for i, l in enumerate(lines) if "ArrowEvalPython" in l)
    below = "\n".join(lines[udf + 1 :])
    first_filter = below.find("Filter isnull(existing_experiment_group")
    first_scan = below.find("Scan")
    assert first_filter != -1 and first_filter < first_scan


def test_split_windows_are_partitioned(spark, small_dir):
    lines = _plan(assignment.stratified_assignment(spark, small_dir))
    assert _single_partition_inputs_are_aggregated(lines)
    windows = [l for l in lines if "Window [" in l and "row_number()" in l]
    assert windows and all("windowspecdefinition(strata_key" in l or "windowspecdefinition(fractional" in l for l in windows)


def test_first_row_per_key_is_limited_before_shuffle(spark, small_dir):
    lines = _plan(assignment.latest_assignment(spark, small_dir))
    text = "\n".join(lines)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_design_counts_finest_grain_once(spark, small_dir):
    pop = design.design_population(spark, small_dir)
    lines = _plan(design.compare_designs_from(pop))
    scans = [l for l in lines if "Scan" in l]
    assert len(scans) == 1


def test_top_levels_limit_before_shuffle(spark, small_dir):
    from holdfast.operators.profile import top_levels
    from holdfast.plans.profiling import population

    pop = population(spark, small_dir)
    text = "\n".join(_plan(top_levels(pop, ["price_plan_label", "region"], 5)))
    assert "WindowGroupLimit" in text and "Partial" in text
