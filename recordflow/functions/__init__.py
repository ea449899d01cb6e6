"""Column expressions shared by the operators. All run inside the JVM."""

from recordflow.functions.text import (
    append_suffix,
    java_split,
    strict_int,
    word_tokens,
)
from recordflow.functions.digest import md5_hex, seeded_draw
from recordflow.functions.events import body_text, header_value, id_header_map, utf8_bytes
from recordflow.functions.times import epoch_millis, utc_date

__all__ = [
    "append_suffix",
    "body_text",
    "epoch_millis",
    "header_value",
    "id_header_map",
    "java_split",
    "md5_hex",
    "seeded_draw",
    "strict_int",
    "utc_date",
    "utf8_bytes",
    "word_tokens",
]
