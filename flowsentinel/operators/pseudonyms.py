"""Flows that can be shared: addresses replaced by keyed pseudonyms that keep subnets together.

Each bit of an IPv4 address is kept or turned, and only the secret key and the
bits before it decide which.  Two addresses therefore share as many leading
bits as their pseudonyms do, and different ones never meet.  One digest per
byte of the address holds the decisions for all 255 beginnings of that byte.
Pseudonyms need no table: every row is replaced on its own, without a shuffle.

Whoever has the key can undo this.  Spark's tasks carry a value derived from it,
so keep what they leave behind as safe as the key.
"""

from __future__ import annotations

import functools
import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentinel.functions.addresses import IPV4_PATTERN
from flowsentinel.functions.features import internal_address
from flowsentinel.operators.enrich import enrich_flows, parse_timestamp
from flowsentinel.schema import FLOW_COLUMNS

# Replaced bytes that a worker remembers, about 20 MB; most addresses share their first bytes with others.
REMEMBERED_BYTES = 100_000
_IPV4 = re.compile(IPV4_PATTERN.replace(r"\z", r"\Z"))


def _keyed_digest(secret: str, text: str) -> str:
    """64 hexadecimal digits that nobody without the secret can compute or extend."""
    inner = hashlib.sha256((secret + text).encode()).hexdigest()
    return hashlib.sha256((secret + inner).encode()).hexdigest()


@functools.lru_cache(maxsize=REMEMBERED_BYTES)
def _replaced_byte(secret: str, ahead: str, place: int, byte: int) -> str:
    """The byte at ``place`` with each bit turned or not, as the digest of what is ``ahead`` says for the bits before it."""
    digest, turned = _keyed_digest(secret, f"{place} {ahead}"), 0
    for level in range(8):
        bit = (byte >> 8 - level) + (1 << level) - 1
        turned = turned << 1 | int(digest[bit >> 2], 16) >> (bit & 3) & 1
    return str(byte ^ turned)


def _pseudonym(secret: str, address: str) -> str:
    if not _IPV4.match(address):
        return "host-" + _keyed_digest(secret, f"text {address}")
    parts = address.split(".")
    return ".".join([_replaced_byte(secret, ".".join(parts[:i]), i, int(part)) for i, part in enumerate(parts)])


def pseudonymize(flows: DataFrame, key: str, columns: tuple[str, ...] = ("src_ip", "dst_ip")) -> DataFrame:
    """``flows`` with the addresses in ``columns`` replaced; equal texts get equal pseudonyms under one key.

    IPv4 addresses become IPv4 addresses, other text becomes ``host-`` and a
    digest, NULL stays NULL.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    secret = hashlib.sha256(key.encode()).hexdigest()

    @F.arrow_udf("string")
    def replaced(addresses: pa.Array) -> pa.Array:
        coded = addresses.dictionary_encode()  # each address of a batch once
        names = [_pseudonym(secret, address) for address in coded.dictionary.to_pylist()]
        return pa.array(names, pa.string()).take(coded.indices)

    return flows.withColumns({column: replaced(column) for column in columns})


def publish_flow_dataset(flows: DataFrame, key: str, path: str) -> DataFrame:
    """Write parsed flows with pseudonyms and the real ``is_internal_src`` as Parquet; return them read back."""
    known = parse_timestamp(flows.select(*FLOW_COLUMNS)).withColumn("is_internal_src", internal_address(F.col("src_ip")))
    pseudonymize(known, key).write.mode("overwrite").parquet(path)
    return flows.sparkSession.read.parquet(path)


def enrich_published(published: DataFrame) -> DataFrame:
    """Published flows as the detectors read them: all features, with ``is_internal_src`` as published."""
    real = published.withColumnRenamed("is_internal_src", "_published")
    return enrich_flows(real).withColumn("is_internal_src", F.col("_published")).drop("_published")
