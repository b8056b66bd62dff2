"""Small frames built by tests."""


def objects_frame(spark, items):
    """An object table from (file_key, body) pairs."""
    return spark.createDataFrame(items, "file_key string, body string")
