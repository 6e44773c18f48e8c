"""Products: the catalogue, what returns take back, and what is bought together."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.conform import TYPED_LINES_SQL
from tillsight.operators.invoices import ROLLUP_INVOICES_SQL, line_total
from tillsight.schemas import MONEY
from tillsight.session import store_for_reuse

# How item pairs are dealt out for counting: the first bounds a task's memory, the second its time.
DIFFERENT_PAIRS_PER_TASK = 4_000_000
PAIRS_PER_TASK = 40_000_000


def product_catalogue(lines: DataFrame) -> DataFrame:
    """One row per stock code, whatever the case of its letters, from typed sales lines.

    ``item`` is the description on most of its lines, ``unit_price`` that of the
    latest dated line with a price; the selling period spans its sales, not its
    returns.  Lines are counted per description first, so a product on very
    many lines reaches the last step as a few rows.
    """
    code = F.translate("stock_code", ascii_lowercase, ascii_uppercase)
    sold_at = F.when(F.col("quantity") > 0, F.col("invoice_ts"))
    priced = F.when(F.col("invoice_ts").isNotNull() & F.col("unit_price").isNotNull(), F.struct("invoice_ts", "line_no", "unit_price"))
    described = lines.where("stock_code is not null").groupBy(code.alias("stock_code"), "description").agg(
        F.count("*").alias("lines"),
        F.max(priced).alias("latest"),
        F.min(sold_at).alias("first_sold_at"),
        F.max(sold_at).alias("last_sold_at"),
    )
    usual = F.when(~F.col("description").isin("", "?"), F.struct((-F.col("lines")).alias("n"), "description"))
    return described.groupBy("stock_code").agg(
        F.min(usual)["description"].alias("item"),
        F.max("latest")["unit_price"].alias("unit_price"),
        F.sum("lines").alias("lines"),
        F.min("first_sold_at").alias("first_sold_at"),
        F.max("last_sold_at").alias("last_sold_at"),
    )


def match_returns(lines: DataFrame) -> DataFrame:
    """Each returned line with the purchase it most likely takes back.

    That is the customer's latest purchase of the product up to the return.
    Lines that lack a customer, product or time match nothing and stay out of
    the ordering by customer and product.
    """
    matchable = F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & F.col("invoice_ts").isNotNull()
    moved = lines.where("quantity != 0").select("*", matchable.alias("matchable"), (F.col("quantity") < 0).alias("returned"))
    purchase = F.when(~F.col("returned"), F.struct("line_no", "unit_price", "invoice_ts"))
    so_far = (
        Window.partitionBy("customer_id", "stock_code")
        .orderBy("invoice_ts", "returned", "line_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = moved.where("matchable").withColumn("purchase", F.last(purchase, ignorenulls=True).over(so_far))
    returns = matched.unionByName(moved.where("not matchable"), allowMissingColumns=True).where("returned")
    seconds = F.unix_seconds("invoice_ts") - F.unix_seconds(F.col("purchase")["invoice_ts"])
    return returns.select(
        "line_no",
        "invoice_no",
        F.col("purchase")["line_no"].alias("purchase_line_no"),
        F.col("purchase")["unit_price"].alias("price_paid"),
        F.floor(seconds / 86400).alias("days_kept"),
        (-line_total()).cast(MONEY).alias("refund"),
    )


def _item_pairs(invoices: DataFrame, item_count: int, pair_count: int) -> DataFrame:
    """Every two item numbers (a, b), a < b, of each invoice's sorted ``ids``, dealt out for counting.

    Items are numbered from the rarest on and dealt into blocks, and each
    invoice goes to the blocks of its items.  A task pairs only its block's
    items with the more common ones, so it meets few different pairs however
    many invoices there are, and a very common item does not fill it.
    """
    # At least four blocks, so that few items also use several cores.
    blocks = 4 + min(pair_count, item_count**2 // 2) // DIFFERENT_PAIRS_PER_TASK
    shares = 1 + pair_count // (blocks * PAIRS_PER_TASK)
    share = F.pmod(F.xxhash64("invoice_no"), F.lit(shares))
    placed = invoices.select("ids", share.alias("share"), F.transform("ids", lambda item: item % blocks).alias("blocks"))
    copies = placed.select("*", F.explode(F.array_distinct("blocks")).alias("block"))
    from_first = F.slice("ids", F.array_position("blocks", F.col("block")).cast("int"), F.size("ids"))
    dealt = copies.select("block", "share", from_first.alias("ids")).where(F.size("ids") > 1).repartitionById(
        blocks * shares, (F.col("share") * blocks + F.col("block")).cast("int")
    )
    rarer = dealt.select("block", "ids", F.posexplode("ids").alias("at", "a")).where(F.col("a") % blocks == F.col("block"))
    return rarer.select("a", F.explode(F.slice("ids", F.col("at") + 2, F.size("ids"))).alias("b"))


def related_products(invoices: DataFrame, size: int = 10, least_together: int = 3) -> DataFrame:
    """For each item, the ``size`` items most unusually frequent in the invoices that contain it.

    ``invoices`` hold each item once.  The score is that of the significant
    terms report.  Only items on ``least_together`` invoices or more can form a
    pair, so the others are left out before pairs are built within an invoice.
    """
    short = F.filter("items", lambda item: F.length(item) <= 256)
    baskets = store_for_reuse(invoices.where("invoice_no is not null").select("invoice_no", short.alias("items")), "baskets")
    entries = baskets.select("invoice_no", F.explode("items").alias("item"))
    counts = entries.groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= least_together)
    # Pairs are counted and ranked by numbers, which take far less room than names: place is in order of the names, id from the rarest item on.
    placed = counts.orderBy("item").withColumn("place", F.monotonically_increasing_id())
    counts = store_for_reuse(placed.orderBy("n", "place").withColumn("id", F.monotonically_increasing_id()), "item-counts")
    numbered = entries.join(counts.select("item", "id"), "item").groupBy("invoice_no").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    held = F.size("items").cast("bigint")
    invoice_count, pair_count = baskets.agg(F.count("*"), F.coalesce(F.sum(held * (held - 1) / 2), F.lit(0)).cast("bigint")).first()
    pairs = _item_pairs(numbered, counts.count(), pair_count)
    together = pairs.groupBy("a", "b").agg(F.count("*").alias("together")).where(F.col("together") >= least_together)
    both = F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("related_id")), F.struct(F.col("b").alias("id"), F.col("a").alias("related_id"))))
    directed = together.select("together", both.alias("pair")).select("pair.*", "together")
    known = directed.join(counts.select("id", "n"), "id").join(
        counts.select(F.col("id").alias("related_id"), F.col("n").alias("related_n"), F.col("place").alias("related_place")), "related_id"
    )
    share = F.col("together") / F.col("n")
    usual = F.col("related_n") / F.lit(invoice_count)
    best = Window.partitionBy("id").orderBy(F.col("score").desc(), "related_place")
    scored = known.where(share > usual).withColumn("score", (share - usual) * share / usual)
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)
    names = counts.select("id", "item")
    named = ranked.join(names, "id").join(names.toDF("related_id", "related_item"), "related_id")
    return named.select("item", F.col("rank").cast("bigint").alias("rank"), "related_item", "together", "score")


# Reference SQL (DuckDB, over the landed ``sales_export`` table).
PRODUCT_CATALOGUE_SQL = f"""
WITH lines AS (SELECT *, translate(stock_code, '{ascii_lowercase}', '{ascii_uppercase}') AS code
               FROM ({TYPED_LINES_SQL}) WHERE stock_code IS NOT NULL)
, named AS (SELECT code, description,
                   row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, description) AS place
            FROM lines WHERE description NOT IN ('', '?') GROUP BY code, description)
, priced AS (SELECT code, unit_price, row_number() OVER (PARTITION BY code ORDER BY invoice_ts DESC, line_no DESC) AS place
             FROM lines WHERE invoice_ts IS NOT NULL AND unit_price IS NOT NULL)
SELECT l.code AS stock_code, any_value(n.description) AS item, any_value(p.unit_price) AS unit_price, count(*) AS lines,
       min(invoice_ts) FILTER (WHERE quantity > 0) AS first_sold_at,
       max(invoice_ts) FILTER (WHERE quantity > 0) AS last_sold_at
FROM lines AS l LEFT JOIN named AS n ON n.code = l.code AND n.place = 1
LEFT JOIN priced AS p ON p.code = l.code AND p.place = 1
GROUP BY l.code
"""

MATCH_RETURNS_SQL = f"""
WITH lines AS ({TYPED_LINES_SQL})
SELECT r.line_no, r.invoice_no, p.line_no AS purchase_line_no, p.unit_price AS price_paid,
       CAST(floor((epoch(r.invoice_ts) - epoch(p.invoice_ts)) / 86400) AS BIGINT) AS days_kept,
       CAST(-r.unit_price * r.quantity AS DECIMAL(38,4)) AS refund
FROM lines AS r LEFT JOIN lines AS p
  ON p.quantity > 0 AND p.customer_id = r.customer_id AND p.stock_code = r.stock_code AND p.invoice_ts <= r.invoice_ts
WHERE r.quantity < 0
QUALIFY row_number() OVER (PARTITION BY r.line_no ORDER BY p.invoice_ts DESC NULLS LAST, p.line_no DESC) = 1
"""

RELATED_PRODUCTS_SQL = f"""
WITH invoices AS (SELECT invoice_no, items FROM ({ROLLUP_INVOICES_SQL}) WHERE invoice_no IS NOT NULL)
, entries AS (SELECT DISTINCT invoice_no, item FROM (SELECT invoice_no, unnest(items) AS item FROM invoices) WHERE length(item) <= 256)
, counts AS (SELECT item, count(*) AS n FROM entries GROUP BY item)
, pairs AS (SELECT a.item, b.item AS related_item, count(*) AS together
            FROM entries AS a JOIN entries AS b ON a.invoice_no = b.invoice_no AND a.item != b.item
            GROUP BY 1, 2 HAVING count(*) >= 3)
, shares AS (SELECT p.*, together / i.n::DOUBLE AS f, r.n / (SELECT count(*) FROM invoices)::DOUBLE AS b
             FROM pairs AS p JOIN counts AS i ON i.item = p.item JOIN counts AS r ON r.item = p.related_item)
SELECT item, row_number() OVER (PARTITION BY item ORDER BY (f - b) * f / b DESC, related_item) AS rank,
       related_item, together, (f - b) * f / b AS score
FROM shares WHERE f > b
QUALIFY rank <= 10
"""
