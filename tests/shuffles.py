"""What a DataFrame's own query sends through shuffles."""


def shuffled(df) -> tuple[int, int]:
    """Runs ``df``; rows and bytes (before compression) of all its shuffles."""
    df.collect()

    def walk(node):
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return walk(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return walk(node.plan())
        below = [walk(node.children().apply(k)) for k in range(node.children().size())]
        if kind == "ShuffleExchangeExec":
            below.append(tuple(node.metrics().apply(name).value() for name in ("shuffleRecordsWritten", "dataSize")))
        return sum(b[0] for b in below), sum(b[1] for b in below)

    return walk(df._jdf.queryExecution().executedPlan())
