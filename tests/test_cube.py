import re

from tests.support import event, facts, get_physical_plan, collect_tuples
from tollbook.reporting import revenue


def test_cube_partitions_by_customer_and_scales_partitions_with_event_count(
    spark, configure
):
    num_customers = 3 * spark.sparkContext.defaultParallelism
    configure({"spark.tollbook.taskRows": "2"})
    cube_df = revenue.build_usage_cube(
        facts(
            spark,
            *(event(n, plan=plan) for n in range(num_customers) for plan in (10, 20)),
        )
    )
    customer_shuffles = re.findall(
        r"Exchange hashpartitioning\((.*customer_id.*?)\)",
        re.sub(r"#\w+", "", get_physical_plan(cube_df)),
    )
    assert customer_shuffles == [f"customer_id, {num_customers}"]
    per_plan = [(level, num_customers, num_customers) for level in (0, 2, 4, 6)] * 2
    all_plans = [(level, 2 * num_customers, num_customers) for level in (1, 3, 5, 7)]
    assert sorted(
        collect_tuples(cube_df, "rolled_up", "event_count", "customer_count")
    ) == sorted(per_plan + all_plans)
