"""Options that readers and writers of external systems pass on, seen by a recording object."""

from types import SimpleNamespace

from nestflow.sinks.writers import write_cassandra, write_jdbc
from nestflow.sources.topics import read_topics


class Recorder:
    """Stands in for a reader or writer and keeps what it is told."""

    def __init__(self):
        self.said = {}

    def format(self, name):
        return self.option("format", name)

    def mode(self, name):
        return self.option("mode", name)

    def option(self, key, value):
        self.said[key] = value
        return self

    def options(self, **options):
        self.said |= options
        return self

    def load(self):
        return self

    def save(self):
        return None


def test_topic_subscription_options():
    seen = read_topics(SimpleNamespace(readStream=Recorder()), "broker:9092", ["a", "b"], group_id="g",
                       starting_offsets="earliest", max_offsets_per_trigger=500).said
    assert seen == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "a,b", "startingOffsets": "earliest",
                    "kafka.group.id": "g", "maxOffsetsPerTrigger": 500}


def test_database_append_options():
    recorder = Recorder()
    # made-up credentials
    write_jdbc(SimpleNamespace(write=recorder), "jdbc:x://host/db", "names", user="writer", password="secret", driver="org.x.Driver")
    assert recorder.said == {"format": "jdbc", "mode": "append", "url": "jdbc:x://host/db", "dbtable": "names", "user": "writer",
                             "password": "secret", "driver": "org.x.Driver"}


def test_wide_column_store_options():
    recorder = Recorder()
    write_cassandra(SimpleNamespace(write=recorder), "space", "profiles", mode="overwrite", host="node1", port=9042)
    said = {key: str(value) for key, value in recorder.said.items()}
    assert said["keyspace"] == "space" and said["table"] == "profiles" and said["mode"] == "overwrite"
    assert said["confirm.truncate"] == "true"
    assert said["spark.cassandra.connection.host"] == "node1" and said["spark.cassandra.connection.port"] == "9042"
