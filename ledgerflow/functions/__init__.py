"""Column expressions used by the operators; all run inside the JVM."""

from ledgerflow.functions.text import decode_utf8, is_valid_utf8_bytes, byte_length

__all__ = ["decode_utf8", "is_valid_utf8_bytes", "byte_length"]
