"""Allow and block rules for web addresses, matched by hashed host and path expressions.

A rule names a host and a directory, as ``example.net/en/``. It fits that host and all its
subdomains when the address's path starts with the directory. Each distinct address is
expanded into its host suffixes times its path prefixes. The SHA-256 digests of these
expressions meet the rules in an equi-join on the first four bytes, then the full digest
decides. The longest fitting rule wins; of equal ones, block goes first.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """Host of an address, A-Z in lower case; empty for null or an address without ``://``."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """Path of an address, without query and fragment; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expressions(depth: Column) -> Column:
    """All host suffixes joined with all directory prefixes, no deeper than any rule is."""
    labels, parts = F.split("host", r"\.", -1), F.split("path", "/", -1)
    n_labels, n_dirs = F.size(labels), F.size(parts) - 1
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(n_labels, depth["labels"])),
        lambda k: F.array_join(F.slice(labels, n_labels - k + 1, k), "."),
    )
    prefixes = F.transform(
        F.sequence(F.lit(1), F.least(n_dirs, depth["dirs"])),
        lambda k: F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.lit("/")),
    )
    return F.flatten(F.transform(suffixes, lambda host: F.transform(prefixes, lambda path: F.concat(host, path))))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """Verdict of the rules on every row of ``pages``.

    ``rules`` has the columns host, path and verdict (allow or block). Paths begin and end
    with a slash; a rule of another form raises an error when the job runs. Returns key,
    host, path, rule (null if none fits) and verdict (``default`` if none fits) for each row,
    repeated rows included; other columns of ``pages`` are not read. A null address has an
    empty host and path and gets the default, as do all rows when there are no rules.
    """
    pages = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    well_formed = F.col("path").startswith("/") & F.col("path").endswith("/") & F.col("verdict").isin("allow", "block")
    rules = rules.select(
        F.when(well_formed, F.concat(_lower(F.col("host")), "path"))
        .otherwise(F.raise_error(F.concat(F.lit("malformed rule: "), F.concat_ws(" ", "host", "path", "verdict"))))
        .alias("rule"),
        F.col("verdict").alias("rule_verdict"),
        F.size(F.split("host", r"\.", -1)).alias("labels"),
        (F.size(F.split("path", "/", -1)) - 1).alias("dirs"),
    ).withColumn("digest", F.sha2("rule", 256))
    depth = rules.agg(F.struct(F.max("labels").alias("labels"), F.max("dirs").alias("dirs"))).scalar()
    addresses = pages.where(F.col("host") != "").where(F.col("path") != "").select("host", "path").distinct()
    fitting = (
        addresses.withColumn("depth", depth)
        .select("host", "path", F.explode(_expressions(F.col("depth"))).alias("expression"))
        .withColumn("found", F.sha2("expression", 256))
        .join(
            rules.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS)),
            F.substring("found", 1, PREFIX_DIGITS) == F.col("prefix"),
        )
        .where(F.col("found") == F.col("digest"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule"), F.col("rule_verdict"), F.col("rule"))).alias("best"))
    )
    return pages.join(fitting, ["host", "path"], "left").select(
        key,
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"),
    )
