"""Outputs: payload builders and deliveries for text folders, Kafka, Redis
hashes, search indexes, SQL upserts and user-written sinks, plus the folder
targets (keyed and append-only) that stand in for those stores."""

from rollstream.sinks.custom import JsonLinesWriter, RecordWriter, deliver
from rollstream.sinks.database import UpsertTable
from rollstream.sinks.files import RecordFolder, print_lines, write_text_files
from rollstream.sinks.keyed import KeyedFolder, latest_in_batch
from rollstream.sinks.services import (
    ElasticsearchIndex,
    KafkaTopic,
    RedisHash,
    hash_entries,
    index_documents,
    kafka_records,
)

__all__ = [
    "JsonLinesWriter",
    "RecordWriter",
    "deliver",
    "UpsertTable",
    "RecordFolder",
    "print_lines",
    "write_text_files",
    "KeyedFolder",
    "latest_in_batch",
    "ElasticsearchIndex",
    "KafkaTopic",
    "RedisHash",
    "hash_entries",
    "index_documents",
    "kafka_records",
]
