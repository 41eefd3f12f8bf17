"""JDBC helpers, checked with stand-ins that record the calls (no database runs)."""

from tablewright.sources import jdbc


class FakeFrame:
    def __init__(self, row=None):
        self.row = row

    def first(self):
        return self.row


class FakeReader:
    def __init__(self):
        self.calls = []

    def jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None,
             properties=None):
        self.calls.append(dict(url=url, table=table, column=column, lower=lowerBound, upper=upperBound,
                               n=numPartitions, props=properties))
        if table.startswith("(SELECT MIN"):
            return FakeFrame((10, 99))
        return FakeFrame()


class FakeSpark:
    def __init__(self):
        self.read = FakeReader()


def test_parallel_read_uses_strides_over_the_partition_column():
    spark = FakeSpark()
    jdbc.jdbc_read(spark, "jdbc:x://db", "accounts", "account_id", 1, 1000, num_partitions=16,
                   properties={"user": "reader"})
    call = spark.read.calls[-1]
    assert (call["column"], call["lower"], call["upper"], call["n"]) == ("account_id", 1, 1001, 16)
    assert call["props"]["fetchsize"] == "10000" and call["props"]["user"] == "reader"


def test_missing_bounds_are_asked_of_the_database():
    spark = FakeSpark()
    jdbc.jdbc_read(spark, "jdbc:x://db", "accounts", "account_id", num_partitions=4)
    bounds, read = spark.read.calls
    assert bounds["table"].startswith("(SELECT MIN(account_id)")
    assert (read["lower"], read["upper"], read["n"]) == (10, 100, 4)


class FakeWriter:
    def __init__(self, log):
        self.log = log

    def mode(self, m):
        self.log["mode"] = m
        return self

    def option(self, k, v):
        self.log[k] = v
        return self

    def jdbc(self, url, table, properties=None):
        self.log.update(url=url, table=table)


class FakeOut:
    def __init__(self, log):
        self.write = FakeWriter(log)
        self.log = log

    def coalesce(self, n):
        self.log["partitions"] = n
        return self


def test_batched_write_options():
    log = {}
    jdbc.jdbc_write(FakeOut(log), "jdbc:x://db", "rate_cards", batch_size=500, num_partitions=4)
    assert log == {"partitions": 4, "mode": "overwrite", "batchsize": "500", "truncate": "true",
                   "url": "jdbc:x://db", "table": "rate_cards"}
