"""Allow or block page addresses: fixed rules first, learned path templates for the rest.

Paths of a host form a tree of steps.  Steps that vary become wildcards:
numbers, and places of a path where most pages have a value of their own.
A branch whose labelled pages are blocked about as often as those of the branch
above is merged with it; otherwise its rate is smoothed towards that one's.  A
template is blocked when more than half of its pages would be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bolspark.session import read_table, written

#: (verdict, host and path); a rule holds for the host, its subdomains, and paths that start with the rule's.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
#: Different values per page from which on a place in a path counts as variable.
VARIABLE_SHARE = 0.2
#: Labelled pages that the rate of the branch above weighs as much as.
PRIOR_WEIGHT = 10
#: Words below which a page counts as empty.
LEAST_WORDS = 20
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def with_address_parts(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path`` of ``url``; both empty for null or without ``://``."""
    after = F.expr("CASE WHEN instr(url, '://') > 0 THEN substr(url, instr(url, '://') + 3) ELSE '' END")
    host = F.regexp_extract(after, r"\A[^/?#]*", 0)
    path = F.regexp_extract(after, r"\A[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.translate(host, _UPPER, _UPPER.lower()), "path": path})


def fitting_rule(rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((F.col("host") == domain) | F.col("host").endswith("." + domain)) & F.col("path").startswith(slash + start)
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, decision).otherwise(verdict)
    return name, verdict


def poor_page(page: Column) -> Column:
    """Whether a page's visible text is junk: hardly any words, or a stray symbol for every fifth one; null for a null page."""
    visible = F.regexp_replace(page, r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>|&(?!amp;|lt;|gt;)#?\w+;", " ")
    words = F.size(F.split(F.trim(F.regexp_replace(visible, r"\s+", " ")), " "))
    symbols = F.length(visible) - F.length(F.translate(visible, "#*$%&|<>", ""))
    return (words < LEAST_WORDS) | (5 * symbols > words)


def _template_rates(paths: DataFrame) -> DataFrame:
    """``host, _steps, block_rate`` for ``paths(host, _steps, pages, labelled, blocked)``, one row per host and path."""
    places = paths.select("host", "pages", F.posexplode("_steps").alias("place", "value")).groupBy("host", "place", "value").agg(
        F.sum("pages").alias("pages")).groupBy("host", "place").agg(F.count("*").alias("values"), F.sum("pages").alias("pages"))
    variable = places.where(F.col("values") > VARIABLE_SHARE * (F.col("pages") + PRIOR_WEIGHT)).groupBy("host").agg(
        F.collect_list("place").alias("_variable"))
    shaped = paths.join(variable, "host", "left").withColumn(
        "_template", F.expr("transform(_steps, (s, k) -> if(coalesce(array_contains(_variable, k), false), '*', s))"))
    templates = shaped.groupBy("host", "_template").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("b"))
    # Branches from the domain over the host down to the whole template; a name of the tree's own, as paths have no such steps.
    domain = F.substring_index("host", ".", -2)
    above = F.expr("transform(sequence(0, size(_template)), k -> named_struct('at', host, 'branch', slice(_template, 1, k)))")
    branches = templates.select("host", "_template", "n", "b", F.posexplode(F.concat(
        F.array(F.struct(F.concat(F.lit("//"), domain).alias("at"), F.array().cast("array<string>").alias("branch"))), above)).alias(
            "depth", "node")).select("host", "_template", "n", "b", "depth", "node.*")
    counts = branches.groupBy("at", "branch").agg(F.sum("n").alias("n"), F.sum("b").alias("b"))
    lines = branches.drop("n", "b").join(counts, ["at", "branch"]).groupBy("host", "_template").agg(
        F.sort_array(F.collect_list(F.struct("depth", "n", "b"))).alias("_line"))
    # A branch within two standard errors of the one above is merged with it, else its rate is smoothed towards that one's.
    rate = F.expr(f"""aggregate(_line, 0.5D, (up, x) -> CASE
        WHEN x.n = 0 OR (x.depth > 0 AND abs(x.b / x.n - up) <= 2 * sqrt(up * (1 - up) / x.n)) THEN up
        ELSE (x.b + {PRIOR_WEIGHT} * up) / (x.n + {PRIOR_WEIGHT}) END)""")
    return shaped.select("host", "_steps", "_template").join(
        lines.select("host", "_template", rate.alias("block_rate")), ["host", "_template"]).drop("_template")


def filter_addresses(pages: DataFrame, rules: list[tuple[str, str]] = RULES, poor: Column | None = None) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict, block_rate`` added.

    The verdict is that of the longest fitting rule, else that of the
    address's template.  Templates learn from the pages labelled by ``poor``
    (true: block, null: no label), and where that says nothing from the
    verdicts of the rules.  Without any label everything else is allowed.
    Null addresses have an empty host and path and are judged like any other
    template; repeated rows count each time; an empty table gives an empty
    one.  Columns of ``pages`` named like the new ones are replaced.
    """
    if poor is not None:
        pages = pages.withColumn("_poor", poor)
    else:
        pages = pages.withColumn("_poor", F.lit(None).cast("boolean"))
    pages = with_address_parts(pages.drop("host", "path", "rule", "verdict", "block_rate"))
    name, verdict = fitting_rule(rules)
    pages = pages.withColumns({"rule": name, "_fixed": verdict, "_steps": F.expr(
        "transform(filter(split(path, '/'), s -> s != ''), s -> regexp_replace(s, '[0-9]+', '*'))")})
    block = F.coalesce("_poor", F.col("_fixed") == "block")
    paths = written(pages.groupBy("host", "_steps").agg(
        F.count("*").alias("pages"), F.count(block).alias("labelled"), F.count_if(block).alias("blocked")), "address-tree")
    return pages.join(_template_rates(paths), ["host", "_steps"], "left").withColumn("verdict", F.coalesce(
        "_fixed", F.when(F.col("block_rate") > 0.5, "block").otherwise("allow"))).drop("_fixed", "_steps", "_poor")


def address_report(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, fitting rule and verdict for every ``pages`` address; templates learn from the pages' own text.

    Columns: ``page_id, host, path, rule, verdict, block_rate``.
    """
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    return filter_addresses(pages, poor=poor_page(F.col("html"))).select("page_id", "host", "path", "rule", "verdict", "block_rate")
