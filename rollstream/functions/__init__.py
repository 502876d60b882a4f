"""Column builders: tokenisers, record rendering and Kafka value parsing."""
from rollstream.functions.render import (
    fixed_decimals,
    labelled,
    record_text,
    text_of,
    tuple_text,
)
from rollstream.functions.text import space_split, whitespace_split

__all__ = [
    "fixed_decimals",
    "labelled",
    "record_text",
    "text_of",
    "tuple_text",
    "space_split",
    "whitespace_split",
]
