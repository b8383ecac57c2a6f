"""Configured data sources (``source_specs``) and what the jobs load from them.

The spec table is configuration: a handful of rows fixed by the operator,
independent of data volume.  It is broadcast when joined to data rows,
behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bolspark.operators.manifest_ops import ROLES, source_of
from bolspark.operators.sizing import broadcast_if_small

HUB_KIND = "hf"
MANIFEST_KIND = "local_manifest"


def is_enabled() -> F.Column:
    """``enabled`` null counts as enabled."""
    return F.coalesce(F.col("enabled"), F.lit(True))


def cap_for(role: F.Column) -> F.Column:
    """n of the max_samples entry naming ``role`` (null when none)."""
    hit = F.filter(F.col("max_samples"), lambda e: e["role"] == role)
    return F.element_at(hit, 1)["n"]


def source_gate(specs: DataFrame) -> DataFrame:
    """One row per (source, role) a preparation run could load.

    Hub sources give one row per configured split entry; manifest sources one
    row per role with no source split; other kinds give none.  Hub train needs
    ``use_for_train``; hub dev/test need ``use_for_eval`` or ``use_for_train``;
    manifest sources ignore the use flags.  ``cap`` is the hub row limit.
    """
    train = F.coalesce(F.col("use_for_train"), F.lit(False))
    evals = F.coalesce(F.col("use_for_eval"), F.lit(False))
    hub = (specs.where(F.col("kind") == HUB_KIND)
           .select("id", "enabled", "use_for_train", "use_for_eval", "max_samples",
                   F.explode("splits").alias("s"))
           .select("id", F.col("s.role").alias("role"), F.col("s.source_split").alias("source_split"),
                   (is_enabled() & F.when(F.col("s.role") == "train", train)
                    .when(F.col("s.role").isin("dev", "test"), evals | train)
                    .otherwise(F.lit(True))).alias("loaded"),
                   cap_for(F.col("s.role")).cast("long").alias("cap")))
    local = (specs.where(F.col("kind") == MANIFEST_KIND)
             .select("id", "enabled", F.explode(F.array(*[F.lit(r) for r in ROLES])).alias("role"))
             .select("id", "role", F.lit(None).cast("string").alias("source_split"),
                     is_enabled().alias("loaded"), F.lit(None).cast("long").alias("cap")))
    return hub.unionByName(local)


def source_table(specs: DataFrame) -> DataFrame:
    return specs.where(is_enabled()).select(
        "id", "kind", "use_for_train", "use_for_eval",
        F.coalesce(F.col("access_note"), F.lit("")).alias("access_note"))


def source_audit(specs: DataFrame, manifest_lines: DataFrame, hub_rows: DataFrame) -> DataFrame:
    """Readiness of every configured source with file / row counts.

    Data tables are reduced to per-source counts first (partial aggregation),
    so the joins below are between small aggregates and the spec table.
    """
    local_counts = (manifest_lines.select(source_of(F.col("manifest_file")).alias("id"), "manifest_file")
                    .groupBy("id").agg(F.count_distinct("manifest_file").alias("l_files"),
                                       F.count(F.lit(1)).alias("l_rows")))
    hub_split_counts = (hub_rows.groupBy(F.col("source_id").alias("id"), "source_split")
                        .agg(F.count(F.lit(1)).alias("n")))
    hub_counts = hub_split_counts.groupBy("id").agg(F.count(F.lit(1)).alias("h_files"),
                                                   F.sum("n").cast("long").alias("h_rows"))
    wanted = (specs.where(F.col("kind") == HUB_KIND)
              .select("id", F.explode("splits.source_split").alias("source_split")).distinct())
    missing = (wanted.join(hub_split_counts.select("id", "source_split"), ["id", "source_split"], "left_anti")
               .groupBy("id").agg(F.array_sort(F.collect_set("source_split")).alias("missing")))
    j = (broadcast_if_small(specs.select("id", "kind", "enabled"))
         .join(local_counts, "id", "left").join(hub_counts, "id", "left").join(missing, "id", "left"))
    disabled = F.col("enabled") == F.lit(False)
    is_hub = F.col("kind") == HUB_KIND
    is_local = F.col("kind") == MANIFEST_KIND
    missing_list = F.coalesce(F.col("missing"), F.array().cast("array<string>"))
    status = (F.when(disabled, F.lit("disabled"))
              .when(is_hub, F.when(F.size(missing_list) > 0, F.lit("not_ready")).otherwise(F.lit("ready")))
              .when(is_local, F.when(F.coalesce(F.col("l_rows"), F.lit(0)) > 0, F.lit("ready"))
                    .otherwise(F.lit("manual")))
              .otherwise(F.lit("unknown")))
    files = (F.when(is_hub, F.coalesce(F.col("h_files"), F.lit(0)))
             .when(is_local, F.coalesce(F.col("l_files"), F.lit(0))).otherwise(F.lit(0)))
    rows = (F.when(is_hub, F.coalesce(F.col("h_rows"), F.lit(0)))
            .when(is_local, F.coalesce(F.col("l_rows"), F.lit(0))).otherwise(F.lit(0)))
    return j.select("id", "kind", status.alias("status"), files.cast("long").alias("files"),
                    rows.cast("long").alias("rows"),
                    F.when(is_hub, missing_list).otherwise(F.array().cast("array<string>")).alias("missing_splits"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the source reports return.
# --------------------------------------------------------------------------

SOURCE_GATE_SQL = """
WITH h AS (SELECT id, enabled, use_for_train, use_for_eval, max_samples, unnest(splits) AS s
           FROM source_specs WHERE kind = 'hf')
SELECT id, s.role AS role, s.source_split AS source_split,
       coalesce(enabled, true) AND CASE WHEN s.role = 'train' THEN coalesce(use_for_train, false)
            WHEN s.role IN ('dev', 'test') THEN coalesce(use_for_eval, false) OR coalesce(use_for_train, false)
            ELSE true END AS loaded,
       (SELECT min(m.n) FROM (SELECT unnest(max_samples) AS m) WHERE m.role = s.role) AS cap
FROM h
UNION ALL
SELECT id, r.role, NULL AS source_split, coalesce(enabled, true) AS loaded, NULL::BIGINT AS cap
FROM source_specs, (VALUES ('train'), ('dev'), ('test')) r(role) WHERE kind = 'local_manifest'
"""

SOURCE_TABLE_SQL = """
SELECT id, kind, use_for_train, use_for_eval, coalesce(access_note, '') AS access_note
FROM source_specs WHERE coalesce(enabled, true)
"""

SOURCE_AUDIT_SQL = """
WITH lc AS (SELECT nullif(regexp_extract(manifest_file, 'data/raw/([^/]+)', 1), '') AS id,
                   count(DISTINCT manifest_file) AS l_files, count(*) AS l_rows
            FROM utterance_manifest GROUP BY 1),
hs AS (SELECT source_id AS id, source_split, count(*) AS n FROM hub_rows GROUP BY 1, 2),
hc AS (SELECT id, count(*) AS h_files, sum(n) AS h_rows FROM hs GROUP BY id),
w AS (SELECT DISTINCT id, unnest(splits).source_split AS source_split FROM source_specs WHERE kind = 'hf'),
m AS (SELECT w.id, list_sort(list(w.source_split)) AS missing FROM w
      WHERE NOT EXISTS (SELECT 1 FROM hs WHERE hs.id = w.id AND hs.source_split = w.source_split) GROUP BY w.id)
SELECT s.id, s.kind,
       CASE WHEN s.enabled = false THEN 'disabled'
            WHEN s.kind = 'hf' THEN CASE WHEN len(coalesce(m.missing, [])) > 0 THEN 'not_ready' ELSE 'ready' END
            WHEN s.kind = 'local_manifest' THEN CASE WHEN coalesce(lc.l_rows, 0) > 0 THEN 'ready' ELSE 'manual' END
            ELSE 'unknown' END AS status,
       CASE WHEN s.kind = 'hf' THEN coalesce(hc.h_files, 0) WHEN s.kind = 'local_manifest' THEN coalesce(lc.l_files, 0)
            ELSE 0 END::BIGINT AS files,
       CASE WHEN s.kind = 'hf' THEN coalesce(hc.h_rows, 0) WHEN s.kind = 'local_manifest' THEN coalesce(lc.l_rows, 0)
            ELSE 0 END::BIGINT AS rows,
       CASE WHEN s.kind = 'hf' THEN coalesce(m.missing, []) ELSE [] END::VARCHAR[] AS missing_splits
FROM source_specs s LEFT JOIN lc ON lc.id = s.id LEFT JOIN hc ON hc.id = s.id LEFT JOIN m ON m.id = s.id
"""
