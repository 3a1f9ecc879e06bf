"""Counting how many rows a plan works out, over all its passes."""


def watched(df):
    """``df`` and an accumulator that adds up its rows each time they are worked out."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), seen
