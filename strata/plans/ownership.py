"""Relationship analytics: related-party clusters and company ownership.

All of these are graph jobs (see :mod:`strata.operators.graph`) over the
company registry's partner links or over shared contact data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.graph import connected_components, path_products, strongly_connected_components
from strata.plans.bureau import BUREAU_SQL, Bureau, Feeds
from strata.plans.gold import current_links
from strata.sources.catalog import Lakehouse, lakehouse_for, overwrite_table

UBO_THRESHOLD = 0.25


def _component_sizes(labels: DataFrame, node: str, comp: str, size: str) -> DataFrame:
    sizes = labels.groupBy(comp).agg(F.count(F.lit(1)).alias(size))
    return labels.join(sizes, comp).select(node, comp, size)


def entity_resolution_clusters(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Clusters of subject documents that share an e-mail or a phone.

    The graph is bipartite - documents linked to the contact values they used -
    so a value shared by many documents adds one edge per document, never an
    edge per pair of documents.
    """
    b = Bureau.from_feeds(Feeds(spark, tables_dir))
    valid = b.subjects_valid
    docs = valid.select("doc_key").distinct()
    contact = (
        valid.select("doc_key", F.concat(F.lit("e:"), F.col("email")).alias("attr"))
        .unionByName(valid.select("doc_key", F.concat(F.lit("p:"), F.col("phone")).alias("attr")))
        .dropna()
        .distinct()
    )
    edges = contact.select(F.col("doc_key").alias("src"), F.col("attr").alias("dst"))
    # Contact values sort after document digits, so a document names the cluster.
    comps = connected_components(edges)
    labelled = docs.join(comps.withColumnRenamed("node", "doc_key"), "doc_key", "left").select(
        "doc_key", F.coalesce(F.col("component"), F.col("doc_key")).alias("cluster_id")
    )
    out = _component_sizes(labelled, "doc_key", "cluster_id", "cluster_size")
    lake = lakehouse_for(spark, lake, "clusters")
    overwrite_table(out, lake.table("silver", "subject_clusters"))
    return spark.table(lake.table("silver", "subject_clusters"))


def _company_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    links = current_links(Feeds(spark, tables_dir).table("partner_links"))
    return links.filter((F.length("company_doc") == 14) & (F.length("partner_doc") == 14))


def corporate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of companies tied by current ownership or directorship
    between companies (direction ignored)."""
    links = _company_links(spark, tables_dir)
    edges = links.select(F.col("partner_doc").alias("src"), F.col("company_doc").alias("dst")).distinct()
    comps = connected_components(edges)
    out = _component_sizes(
        comps.select(F.col("node").alias("company_doc"), F.col("component").alias("group_id")),
        "company_doc", "group_id", "group_size",
    )
    return out


def ownership_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies that own themselves through circular chains of holdings."""
    links = _company_links(spark, tables_dir).filter(F.col("role") == "shareholder")
    edges = links.select(F.col("partner_doc").alias("src"), F.col("company_doc").alias("dst")).distinct()
    scc = strongly_connected_components(edges)
    out = _component_sizes(
        scc.select(F.col("node").alias("company_doc"), F.col("scc").alias("cycle_group")),
        "company_doc", "cycle_group", "cycle_size",
    )
    return out.filter(F.col("cycle_size") >= 2)


def ultimate_beneficial_owners(
    spark: SparkSession, tables_dir: str, threshold: float = UBO_THRESHOLD
) -> DataFrame:
    """People owning at least ``threshold`` of a company, directly or through
    chains of companies; effective share sums the products of shares over all
    simple paths."""
    links = current_links(Feeds(spark, tables_dir).table("partner_links")).filter(
        F.col("role") == "shareholder"
    )
    holdings = links.groupBy("partner_doc", "company_doc").agg(
        (F.sum(F.coalesce(F.col("share_pct"), F.lit(0.0))) / 100.0).alias("weight")
    )
    starts = holdings.filter(F.length("partner_doc") == 11).select(
        F.col("partner_doc").alias("origin"), F.col("company_doc").alias("node"), "weight"
    )
    steps = holdings.filter(F.length("partner_doc") != 11).select(
        F.col("partner_doc").alias("src"), F.col("company_doc").alias("dst"), "weight"
    )
    paths = path_products(starts, steps)
    return (
        paths.groupBy(F.col("node").alias("company_doc"), F.col("origin").alias("person_doc"))
        .agg(F.sum("weight").alias("effective_share"), F.min("length").cast("int").alias("shortest_path"))
        .filter(F.col("effective_share") >= threshold)
    )


def provider_overlap_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects shared by each pair of providers, with Jaccard similarity.

    Pairs are counted per subject from the (small) set of providers that sent
    it; the provider list of one subject is bounded by the number of
    providers, so no subject-level group grows with the data.
    """
    b = Bureau.from_feeds(Feeds(spark, tables_dir))
    sent = b.subjects_valid.select("provider_id", "doc_key").distinct()
    sizes = sent.groupBy("provider_id").agg(F.count(F.lit(1)).alias("n"))
    a = sent.select(F.col("doc_key"), F.col("provider_id").alias("provider_a"))
    c = sent.select(F.col("doc_key"), F.col("provider_id").alias("provider_b"))
    shared = (
        a.join(c, "doc_key")
        .filter(F.col("provider_a") < F.col("provider_b"))
        .groupBy("provider_a", "provider_b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    out = shared.join(sizes.select(F.col("provider_id").alias("provider_a"), F.col("n").alias("a_subjects")), "provider_a")
    out = out.join(sizes.select(F.col("provider_id").alias("provider_b"), F.col("n").alias("b_subjects")), "provider_b")
    return out.select(
        "provider_a", "provider_b", "shared", "a_subjects", "b_subjects",
        (F.col("shared") / (F.col("a_subjects") + F.col("b_subjects") - F.col("shared"))).alias("jaccard"),
    )


# ---------------------------------------------------------------- equivalent SQL (DuckDB), checked by tests

PROVIDER_OVERLAP_SQL = BUREAU_SQL + """
, sent AS (SELECT DISTINCT provider_id, doc_key FROM s_valid),
sizes AS (SELECT provider_id, COUNT(*) AS n FROM sent GROUP BY ALL),
pairs AS (
  SELECT a.provider_id AS provider_a, b.provider_id AS provider_b, COUNT(*) AS shared
  FROM sent a JOIN sent b ON a.doc_key = b.doc_key AND a.provider_id < b.provider_id GROUP BY ALL
)
SELECT provider_a, provider_b, shared, sa.n AS a_subjects, sb.n AS b_subjects,
       shared / (sa.n + sb.n - shared) AS jaccard
FROM pairs JOIN sizes sa ON sa.provider_id = provider_a JOIN sizes sb ON sb.provider_id = provider_b
"""

CORPORATE_GROUPS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT partner_doc AS a, company_doc AS b FROM partner_links
  WHERE (valid_to IS NULL OR valid_to > DATE '2026-12-31') AND length(company_doc) = 14 AND length(partner_doc) = 14
), e AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(node, other) AS (
  SELECT a, a FROM e UNION SELECT r.node, e.b FROM reach r JOIN e ON e.a = r.other
), g AS (SELECT node, MIN(other) AS group_id FROM reach GROUP BY node)
SELECT node AS company_doc, group_id, COUNT(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""

OWNERSHIP_CYCLES_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT partner_doc AS a, company_doc AS b FROM partner_links
  WHERE (valid_to IS NULL OR valid_to > DATE '2026-12-31') AND role = 'shareholder'
    AND length(company_doc) = 14 AND length(partner_doc) = 14 AND partner_doc <> company_doc
), reach(x, y) AS (
  SELECT a, b FROM e UNION SELECT r.x, e.b FROM reach r JOIN e ON e.a = r.y
), mutual AS (
  SELECT r1.x, r1.y FROM reach r1 JOIN reach r2 ON r1.x = r2.y AND r1.y = r2.x
), g AS (
  SELECT x AS company_doc, LEAST(x, MIN(y)) AS cycle_group FROM mutual GROUP BY x
)
SELECT company_doc, cycle_group, COUNT(*) OVER (PARTITION BY cycle_group) AS cycle_size FROM g
"""

BENEFICIAL_OWNERS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT * FROM partner_links WHERE (valid_to IS NULL OR valid_to > DATE '2026-12-31') AND role = 'shareholder'
), h AS (
  SELECT partner_doc, company_doc, SUM(COALESCE(share_pct, 0)) / 100.0 AS w FROM links GROUP BY ALL
), paths(origin, node, w, len, visited) AS (
  SELECT partner_doc, company_doc, w, 1, [company_doc] FROM h WHERE length(partner_doc) = 11
  UNION ALL
  SELECT p.origin, h.company_doc, p.w * h.w, p.len + 1, list_append(p.visited, h.company_doc)
  FROM paths p JOIN h ON h.partner_doc = p.node AND length(h.partner_doc) <> 11
  WHERE NOT list_contains(p.visited, h.company_doc)
)
SELECT node AS company_doc, origin AS person_doc, SUM(w) AS effective_share, CAST(MIN(len) AS INTEGER) AS shortest_path
FROM paths GROUP BY ALL HAVING SUM(w) >= 0.25
"""

RESOLUTION_CLUSTERS_SQL = BUREAU_SQL.replace("WITH ", "WITH RECURSIVE ", 1) + """
, docs AS (SELECT DISTINCT doc_key FROM s_valid),
ed AS (
  SELECT DISTINCT doc_key, 'e:' || email AS attr FROM s_valid WHERE email IS NOT NULL
  UNION SELECT DISTINCT doc_key, 'p:' || phone FROM s_valid WHERE phone IS NOT NULL
), dd AS (SELECT DISTINCT a.doc_key AS x, b.doc_key AS y FROM ed a JOIN ed b USING (attr)),
reach(x, y) AS (
  SELECT doc_key, doc_key FROM docs UNION SELECT r.x, dd.y FROM reach r JOIN dd ON dd.x = r.y
), c AS (SELECT x AS doc_key, MIN(y) AS cluster_id FROM reach GROUP BY x)
SELECT doc_key, cluster_id, COUNT(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM c
"""
