"""Small made-up log tables for the tests."""

def log_rows(spark, rows):
    """A small log from ``(topic, partition, offset, ms, value)`` tuples."""
    import datetime as dt

    data = [
        (str(o), v, t, p, o, dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).replace(tzinfo=None))
        for t, p, o, ms, v in rows
    ]
    return spark.createDataFrame(
        data, "key STRING, value STRING, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP")


def counted(df, column):
    """``df``, and an accumulator that counts how often a value of its text ``column`` is read."""
    from pyspark.sql import functions as F

    reads = df.sparkSession.sparkContext.accumulator(0)

    def read(text):
        reads.add(1)
        return text

    return df.withColumn(column, F.udf(read, "string")(column)), reads
