"""Sources: files, URL bodies and topic streams."""

from nestflow.sources.files import AVRO_FORMAT_CLASS, infer_json, read_avro, read_delimited, read_json_documents, read_or_empty
from nestflow.sources.topics import of_topics, payload_text, read_topic_archive, read_topics, text_records
from nestflow.sources.urls import fetch_urls

__all__ = [
    "AVRO_FORMAT_CLASS",
    "fetch_urls",
    "infer_json",
    "of_topics",
    "payload_text",
    "read_avro",
    "read_delimited",
    "read_json_documents",
    "read_or_empty",
    "read_topic_archive",
    "read_topics",
    "text_records",
]
