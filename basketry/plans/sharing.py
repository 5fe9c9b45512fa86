"""Copies of the purchase log for others, without what identifies a buyer."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.ipv4 import ipv4_key
from basketry.plans.geography import KEY_BY_IP_SQL
from basketry.session import checkpoint_root
from basketry.sources.tables import read_purchases

#: Lengths of the network prefixes that may stand for an address, from the closest on.
PREFIXES = (24, 16, 8)


def _block(prefix: int) -> Column:
    return F.shiftright("_ip", 32 - prefix)


def _as_text(prefix: int) -> Column:
    octets = [F.shiftright("_ip", shift).bitwiseAND(255 if 32 - prefix <= shift else 0).cast("string") for shift in (24, 16, 8, 0)]
    return F.concat(F.concat_ws(".", *octets), F.lit(f"/{prefix}"))


def shared_networks(addresses: DataFrame, k: int, prefixes: tuple[int, ...] = PREFIXES) -> dict[int, DataFrame]:
    """By prefix, the blocks (column ``block``) that stand for at least ``k`` of the distinct ``addresses`` (_ip).

    An address counts for the first prefix whose block has ``k`` addresses that no closer block stands for.
    """
    found, rest = {}, addresses.distinct()
    for prefix in prefixes:
        blocks = rest.groupBy(_block(prefix).alias("block")).count().where(F.col("count") >= k).select("block").checkpoint()
        rest = rest.join(blocks, _block(prefix) == blocks["block"], "left_anti").checkpoint()
        found[prefix] = blocks
    return found


def anonymised_purchases(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The purchases with ``network`` in place of ``ip_address``, each standing for ``k`` addresses or more.

    Null where the address is null or invalid, or where even the widest network has fewer.
    """
    keyed = purchases.withColumn("_ip", ipv4_key("ip_address"))
    networks = []
    for prefix, blocks in shared_networks(keyed.where("_ip is not null").select("_ip"), k).items():
        marked = blocks.select(F.col("block").alias(f"_block{prefix}"))
        keyed = keyed.join(marked, _block(prefix) == F.col(f"_block{prefix}"), "left")
        networks.append(F.when(F.col(f"_block{prefix}").isNotNull(), _as_text(prefix)))
    return keyed.select(*[c for c in purchases.columns if c != "ip_address"], reduce(F.coalesce, networks).alias("network"))


def run_anonymised_purchases(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The copy, written to ``target`` and read back."""
    target = target or f"{checkpoint_root(spark)}/anonymised-{uuid.uuid4().hex}"
    anonymised_purchases(read_purchases(spark, folder)).write.parquet(target)
    return spark.read.parquet(target)


ANONYMISED_PURCHASES_SQL = "WITH keyed AS (" + KEY_BY_IP_SQL + """),
left24 AS (SELECT DISTINCT ip FROM keyed WHERE ip IS NOT NULL),
blocks24 AS (SELECT ip >> 8 AS block FROM left24 GROUP BY 1 HAVING count(*) >= 10),
left16 AS (SELECT ip FROM left24 WHERE ip >> 8 NOT IN (SELECT block FROM blocks24)),
blocks16 AS (SELECT ip >> 16 AS block FROM left16 GROUP BY 1 HAVING count(*) >= 10),
left8 AS (SELECT ip FROM left16 WHERE ip >> 16 NOT IN (SELECT block FROM blocks16)),
blocks8 AS (SELECT ip >> 24 AS block FROM left8 GROUP BY 1 HAVING count(*) >= 10)
SELECT product_name, product_price, purchase_date, category, CASE
  WHEN ip >> 8 IN (SELECT block FROM blocks24) THEN concat_ws('.', ip >> 24, (ip >> 16) & 255, (ip >> 8) & 255, '0/24')
  WHEN ip >> 16 IN (SELECT block FROM blocks16) THEN concat_ws('.', ip >> 24, (ip >> 16) & 255, '0.0/16')
  WHEN ip >> 24 IN (SELECT block FROM blocks8) THEN concat_ws('.', ip >> 24, '0.0.0/8') END AS network
FROM keyed
"""
