"""Inputs: text files (batch and stream), Kafka topics (live or exported
records), the ``readings_replay`` user-defined source and rows given in code."""

from rollstream.sources.collection import from_rows
from rollstream.sources.replay import replay_stream, replay_table
from rollstream.sources.text import read_text_files, text_file_stream

__all__ = [
    "from_rows",
    "replay_stream",
    "replay_table",
    "read_text_files",
    "text_file_stream",
]
