"""Tables that grow with the corpus are never gathered on the driver to be broadcast."""

from projectlens.llm import exact_dedup, near_dedup
from projectlens.operators import components


def test_only_the_bitmap_of_rows_is_broadcast(spark, monkeypatch):
    plans = []

    def noted(module):
        store = module.stored

        def store_and_note(df, name):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return store(df, name)
        monkeypatch.setattr(module, "stored", store_and_note)

    for module in (near_dedup, components, exact_dedup):
        noted(module)
    texts = [" ".join(f"w{i // 4}x{j}" for j in range(40)) + f" end{i % 4}" for i in range(40)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for groups in (near_dedup.near_groups(table), exact_dedup.exact_groups(table)):
        plans.append(groups._jdf.queryExecution().executedPlan().toString())
    joins = [line for plan in plans for line in plan.splitlines() if "Join" in line]
    assert len(joins) > 15
    assert [line for line in joins if "Broadcast" in line and "piece" not in line] == []
