"""Keyed tokens and reversible encryption for sensitive columns.

Both run as native expressions. The key is always supplied by the caller. A key given as
bytes becomes a literal, which query plans and event logs show; :func:`with_secret` adds it
as columns instead, so that plans hold their names only.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SHA256_BLOCK = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _hmac_pads(key: bytes) -> tuple[bytes, bytes]:
    if len(key) > _SHA256_BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_SHA256_BLOCK, b"\x00")
    return bytes(b ^ _INNER_PAD for b in key), bytes(b ^ _OUTER_PAD for b in key)


def with_secret(df: DataFrame, key: bytes) -> DataFrame:
    """Add the columns ``_inner``, ``_outer`` and ``_key`` that the functions below take as a key.

    They come from a table of one row, so no plan shows their values. Drop them after use.
    """
    inner, outer = _hmac_pads(key)
    secret = df.sparkSession.createDataFrame([(bytearray(inner), bytearray(outer), bytearray(key))], "_inner binary, _outer binary, _key binary")
    return df.join(F.broadcast(secret))


def hmac_sha256_hex(c: Column | str, key: bytes | tuple[Column, Column]) -> Column:
    """Lower-case hexadecimal HMAC-SHA-256 of the UTF-8 bytes of ``c`` under ``key``.

    HMAC(K, m) = H((K ^ opad) || H((K ^ ipad) || m)), built from ``sha2`` so that no
    Python runs per row. Null stays null.
    """
    inner_pad, outer_pad = map(F.lit, _hmac_pads(key)) if isinstance(key, bytes) else key
    message = F.encode(_col(c), "UTF-8")
    inner = F.unhex(F.sha2(F.concat(inner_pad, message), 256))
    return F.sha2(F.concat(outer_pad, inner), 256)


def _aes_key(key: bytes | Column) -> bytes | Column:
    if isinstance(key, Column):
        return key
    if len(key) not in (16, 24, 32):
        raise ValueError("AES keys must be 16, 24 or 32 bytes long")
    return key


def encrypt_text(c: Column | str, key: bytes | Column) -> Column:
    """AES-GCM encryption of the UTF-8 text, returned as base64 text. Null stays null.

    Each value gets a random initialisation vector, so equal inputs give different
    outputs; use :func:`hmac_sha256_hex` where equal values must match.
    """
    return F.base64(F.aes_encrypt(F.encode(_col(c), "UTF-8"), F.lit(_aes_key(key)), F.lit("GCM")))


def decrypt_text(c: Column | str, key: bytes) -> Column:
    """Inverse of :func:`encrypt_text`."""
    raw = F.aes_decrypt(F.unbase64(_col(c)), F.lit(_aes_key(key)), F.lit("GCM"))
    return F.decode(raw, "UTF-8")
