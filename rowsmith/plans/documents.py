"""Jobs over JSON account documents (``account_docs``).

Each document is parsed once into a VARIANT.  Paths such as
``Account.Order.Product`` are walked inside the row with higher-order
functions, treating a list or a single object alike at every level, so a
document of any size is one row's work and never a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.errors import JobResult
from rowsmith.functions import documents as doc
from rowsmith.functions.casts import NUMERIC_TEXT
from rowsmith.operators.records import with_column_once
from rowsmith.sources.work import read_table

PRODUCT_TYPE = "struct<product_name:string,product_id:bigint,sku:string,price:double,quantity:bigint>"


def account_docs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents with ``v``, the parsed VARIANT (parsed once per row)."""
    docs = read_table(spark, sf_dir, "account_docs").select("doc_id", "doc")
    return with_column_once(docs, "v", doc.parse("doc")).drop("doc")


def _parsed(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """(parsed documents, quarantine of text that is not JSON)."""
    d = account_docs(spark, sf_dir)
    return d.where(F.col("v").isNotNull()), d.where(F.col("v").isNull()).select("doc_id", F.lit("not valid JSON").alias("reason"))


def _objects(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """(documents whose top level is an object, quarantine of everything else)."""
    d = account_docs(spark, sf_dir)
    ok = doc.is_object(F.col("v"))
    quarantine = d.where(~F.coalesce(ok, F.lit(False))).select(
        "doc_id", F.when(F.col("v").isNull(), F.lit("not valid JSON")).otherwise(F.lit("top level is not an object")).alias("reason")
    )
    return d.where(ok), quarantine


def present(x: Column) -> Column:
    """The value is there and is not JSON null."""
    return x.isNotNull() & ~F.is_variant_null(x)


def text_of(v: Column) -> Column:
    """A leaf as text: strings as they are, other scalars as written, JSON null as null."""
    return doc.render_text(v)


def product_struct(p: Column) -> Column:
    """A product VARIANT as a typed struct (name, id, SKU, price, whole quantity)."""
    return F.struct(
        text_of(doc.get(p, "Product Name")).alias("product_name"),
        doc.whole_number(doc.get(p, "ProductID")).alias("product_id"),
        text_of(doc.get(p, "SKU")).alias("sku"),
        doc.number_as_double(doc.get(p, "Price")).alias("price"),
        doc.whole_number(doc.get(p, "Quantity")).alias("quantity"),
    )


def products_of(v: Column) -> Column:
    """Every product reached through Account.Order.Product, in document order."""
    return doc.walk(v, "Account", "Order", "Product")


def run_decode_account_docs(spark: SparkSession, sf_dir: str) -> JobResult:
    """One record per document (or per element of a top-level array) with account summary fields."""
    d = account_docs(spark, sf_dir)
    v = F.col("v")
    is_obj, lst = doc.is_object(v), doc.as_list(v)
    elems = F.when(is_obj, F.array(v)).otherwise(lst)
    exploded = d.where(is_obj | lst.isNotNull()).select("doc_id", F.posexplode(elems).alias("elem_pos", "e"))
    rec_ok = doc.is_object(F.col("e"))
    order = doc.get(F.col("e"), "Account", "Order")
    order_list = doc.as_list(order)
    product_count = F.aggregate(
        F.transform(order_list, lambda o: F.coalesce(F.size(doc.as_list(doc.get(o, "Product"))), F.lit(0))),
        F.lit(0).cast("bigint"), lambda acc, n: acc + n,
    )
    records = exploded.where(rec_ok).select(
        "doc_id", F.col("elem_pos").cast("int"),
        text_of(doc.get(F.col("e"), "Account", "Account Name")).alias("account_name"),
        doc.kind(order).alias("order_kind"),
        F.when(order_list.isNotNull(), product_count).alias("product_count"),
    )
    quarantine = (
        d.where(~(is_obj | lst.isNotNull()) | v.isNull()).where(~F.coalesce(F.is_variant_null(v), F.lit(False)))
        .select("doc_id", F.lit(None).cast("int").alias("elem_pos"),
                F.when(v.isNull(), F.lit("not valid JSON")).otherwise(F.lit("not a document")).alias("reason"))
        .unionByName(exploded.where(~rec_ok).select("doc_id", F.col("elem_pos").cast("int"),
                                                    F.lit("array element is not an object").alias("reason")))
    )
    return JobResult(records, quarantine)


def decode_account_docs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One record per document (or per element of a top-level array) with account summary fields.

    Rejects and counters are stored in the run folder; ``run_decode_account_docs`` gives them as tables.
    """
    return run_decode_account_docs(spark, sf_dir).with_side_outputs("decode_account_docs")


def run_account_order_value(spark: SparkSession, sf_dir: str) -> JobResult:
    """Sum of price times quantity over every product of each document (double arithmetic)."""
    d, bad_json = _parsed(spark, sf_dir)
    v = F.col("v")
    d = with_column_once(d, "prods", products_of(v))
    prods = F.col("prods")

    def bad(x: Column) -> Column:
        return x.isNotNull() & ~doc.is_number(x)

    failing = F.exists(prods, lambda p: bad(doc.get(p, "Price")) | bad(doc.get(p, "Quantity")))
    total = F.aggregate(
        prods, F.lit(0.0).cast("double"),
        lambda acc, p: acc + F.coalesce(
            doc.number_as_double(doc.get(p, "Price")) * doc.number_as_double(doc.get(p, "Quantity")), F.lit(0.0)),
    )
    accounts = F.flatten(F.transform(doc.items(v), lambda e: doc.items(doc.get(e, "Account"))))
    flagged = d.select(
        "doc_id",
        text_of(doc.get(F.get(accounts, 0), "Account Name")).alias("account_name"),
        total.alias("total_value"),
        failing.alias("__failed"),
    )
    result = flagged.where(~F.col("__failed")).drop("__failed")
    quarantine = bad_json.unionByName(
        flagged.where(F.col("__failed")).select("doc_id", F.lit("Price or Quantity is not a number").alias("reason"))
    )
    return JobResult(result, quarantine)


def account_order_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum of price times quantity over every product of each document (double arithmetic).

    Rejects and counters are stored in the run folder; ``run_account_order_value`` gives them as tables.
    """
    return run_account_order_value(spark, sf_dir).with_side_outputs("account_order_value")


def run_account_products_rows(spark: SparkSession, sf_dir: str) -> JobResult:
    """One row per product reached by walking accounts, orders and products."""
    d, quarantine = _parsed(spark, sf_dir)
    rows = d.select("doc_id", F.posexplode(products_of(F.col("v"))).alias("ordinal", "p"))
    result = rows.select("doc_id", F.col("ordinal").cast("int"), product_struct(F.col("p")).alias("s")).select(
        "doc_id", "ordinal", "s.*"
    )
    return JobResult(result, quarantine)


def account_products_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per product reached by walking accounts, orders and products.

    Text that is not JSON is stored in the run folder.
    """
    return run_account_products_rows(spark, sf_dir).with_side_outputs("account_products_rows")


def account_sku_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the SKUs reached through its orders and products (null when none)."""
    d = account_docs(spark, sf_dir)
    skus = F.filter(F.transform(products_of(F.col("v")), lambda p: text_of(doc.get(p, "SKU"))), lambda s: s.isNotNull())
    return d.select(
        "doc_id", F.col("v").isNotNull().alias("parsed"),
        F.when(F.size(skus) > 0, skus).alias("skus"),
    )


def run_account_product_path_whole(spark: SparkSession, sf_dir: str) -> JobResult:
    """Each document's products kept whole as one list (documents without products give no row)."""
    d, quarantine = _parsed(spark, sf_dir)
    products = F.transform(products_of(F.col("v")), product_struct)
    result = d.select("doc_id", products.cast(f"array<{PRODUCT_TYPE}>").alias("products")).where(F.size("products") > 0)
    return JobResult(result, quarantine)


def account_product_path_whole(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's products kept whole as one list (documents without products give no row).

    Text that is not JSON is stored in the run folder.
    """
    return run_account_product_path_whole(spark, sf_dir).with_side_outputs("account_product_path_whole")


def run_account_order_skus_nested(spark: SparkSession, sf_dir: str) -> JobResult:
    """Per order, the list of its product SKUs, keeping the nesting."""
    d, quarantine = _parsed(spark, sf_dir)
    orders = doc.walk(F.col("v"), "Account", "Order")
    nested = F.transform(
        orders,
        lambda o: F.filter(F.transform(doc.items(doc.get(o, "Product")), lambda p: text_of(doc.get(p, "SKU"))),
                           lambda s: s.isNotNull()),
    )
    result = d.select("doc_id", nested.alias("skus_by_order")).where(F.size("skus_by_order") > 0)
    return JobResult(result, quarantine)


def account_order_skus_nested(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per order, the list of its product SKUs, keeping the nesting.

    Text that is not JSON is stored in the run folder.
    """
    return run_account_order_skus_nested(spark, sf_dir).with_side_outputs("account_order_skus_nested")


def run_assert_container_kinds(spark: SparkSession, sf_dir: str) -> JobResult:
    """Account must be an object and Account.Order a list; other shapes are rejected with a reason."""
    d = account_docs(spark, sf_dir)
    v = F.col("v")
    acc = doc.get(v, "Account")
    order = doc.get(acc, "Order")
    reason = (
        F.when(v.isNull(), F.lit("not valid JSON"))
        .when(~doc.is_object(v), F.lit("top level is not an object"))
        .when(present(acc) & ~doc.is_object(acc), F.lit("Account is not an object"))
        .when(present(order) & ~doc.is_list(order), F.lit("Account.Order is not a list"))
    )
    flagged = d.select(
        "doc_id",
        text_of(doc.get(acc, "Account Name")).alias("account_name"),
        F.size(doc.as_list(order)).cast("int").alias("order_count"),
        reason.alias("__reason"),
    )
    result = flagged.where(F.col("__reason").isNull()).drop("__reason")
    rejects = flagged.where(F.col("__reason").isNotNull()).select("doc_id", F.col("__reason").alias("reason"))
    return JobResult(result, rejects)


def assert_container_kinds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Account must be an object and Account.Order a list; other shapes are rejected with a reason.

    Rejects and counters are stored in the run folder; ``run_assert_container_kinds`` gives them as tables.
    """
    return run_assert_container_kinds(spark, sf_dir).with_side_outputs("assert_container_kinds")


def run_require_product_quantity(spark: SparkSession, sf_dir: str) -> JobResult:
    """Products with a required Quantity (missing fails, null passes) and an optional Price."""
    d, quarantine = _objects(spark, sf_dir)
    orders = d.select("doc_id", F.posexplode(doc.as_list(doc.get(F.col("v"), "Account", "Order"))).alias("order_pos", "o"))
    prods = orders.select("doc_id", "order_pos", F.posexplode(doc.as_list(doc.get(F.col("o"), "Product"))).alias("product_pos", "p"))
    q = doc.get(F.col("p"), "Quantity")
    q_text = F.try_variant_get(q, "$", "string")
    q_dec = F.when(doc.is_number(q), F.try_variant_get(q, "$", "decimal(38,18)")).when(
        doc.is_string(q) & q_text.rlike(NUMERIC_TEXT), q_text.try_cast("decimal(38,18)"))
    q_val = F.when(q_dec == F.floor(q_dec), q_dec.try_cast("bigint"))
    message = (
        F.when(q.isNull(), F.lit("Missing required field: Quantity"))
        .when(F.is_variant_null(q), F.lit(None).cast("string"))
        .when(q_val.isNull(), F.concat(F.lit("Quantity is not a whole number: "), doc.to_json_text(q)))
    )
    flagged = prods.select(
        "doc_id", F.col("order_pos").cast("int"), F.col("product_pos").cast("int"),
        doc.whole_number(doc.get(F.col("p"), "ProductID")).alias("product_id"),
        q_val.alias("quantity"),
        doc.number_as_double(doc.get(F.col("p"), "Price")).alias("price"),
        message.alias("__message"),
    )
    result = flagged.where(F.col("__message").isNull()).drop("__message")
    rejects = flagged.where(F.col("__message").isNotNull()).select(
        "doc_id", "order_pos", "product_pos", F.lit("Quantity").alias("field"), F.col("__message").alias("message"))
    return JobResult(result, rejects, extras={"quarantine": quarantine})


def require_product_quantity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Products with a required Quantity (missing fails, null passes) and an optional Price.

    Rejects and counters are stored in the run folder; ``run_require_product_quantity`` gives them as tables.
    """
    return run_require_product_quantity(spark, sf_dir).with_side_outputs("require_product_quantity")


def run_account_orders_unnest_null(spark: SparkSession, sf_dir: str) -> JobResult:
    """Explode Account.Order; an Order that is present but not a list gives one null row."""
    d, quarantine = _objects(spark, sf_dir)
    order = doc.get(F.col("v"), "Account", "Order")
    lst = doc.as_list(order)
    failed = order.isNotNull() & ~F.is_variant_null(order) & lst.isNull()
    staged = d.select("doc_id", lst.alias("lst"), failed.alias("failed"))
    rows = staged.where(~F.col("failed")).select("doc_id", F.posexplode("lst").alias("order_pos", "o")).select(
        "doc_id", F.col("order_pos").cast("int"),
        F.when(doc.is_object(F.col("o")), text_of(doc.get(F.col("o"), "OrderID"))).alias("order_id"),
    )
    nulls = staged.where(F.col("failed")).select("doc_id", F.lit(None).cast("int").alias("order_pos"),
                                                 F.lit(None).cast("string").alias("order_id"))
    counters = staged.agg(F.count(F.lit(1)).alias("processed"), F.count_if("failed").alias("failed"))
    return JobResult(rows.unionByName(nulls), quarantine, counter_frame=counters)


def account_orders_unnest_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode Account.Order; an Order that is present but not a list gives one null row.

    Rejects and counters are stored in the run folder; ``run_account_orders_unnest_null`` gives them as tables.
    """
    return run_account_orders_unnest_null(spark, sf_dir).with_side_outputs("account_orders_unnest_null")


def run_account_orders_keep_account(spark: SparkSession, sf_dir: str) -> JobResult:
    """One row per order of an account, beside the whole document without its order list."""
    d, quarantine = _objects(spark, sf_dir)
    v = F.col("v")
    account, order = doc.get(v, "Account"), doc.get(v, "Account", "Order")
    reason = F.when(present(account) & ~doc.is_object(account), F.lit("Account is not an object")).when(
        present(order) & ~doc.is_list(order), F.lit("Order is not a list"))
    d = d.withColumn("reason", reason)
    listed = d.where("reason is null").where(F.size(doc.as_list(order)) > 0)
    rows = with_column_once(listed, "rest", doc.to_json_text(doc.without(v, "Account", "Order"))).select(
        "doc_id", "rest", F.posexplode(doc.as_list(order)).alias("order_pos", "o"))
    result = rows.select(
        "doc_id", F.col("order_pos").cast("int"), text_of(doc.get(F.col("o"), "OrderID")).alias("order_id"),
        F.coalesce(doc.to_json_text(F.col("o")), F.lit("null")).alias("order"), "rest",
    )
    return JobResult(result, quarantine.unionByName(d.where("reason is not null").select("doc_id", "reason")))


def account_orders_keep_account(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per order beside the rest of its account; documents in error are stored in the run folder."""
    return run_account_orders_keep_account(spark, sf_dir).with_side_outputs("account_orders_keep_account")


# --- reference SQL (DuckDB, tables registered as views under their names) ------------------

def _items_sql(x: str) -> str:
    return (f"CASE json_type({x}) WHEN 'ARRAY' THEN CAST({x} AS JSON[]) WHEN 'OBJECT' THEN [{x}] "
            f"ELSE CAST([] AS JSON[]) END")


def _whole_sql(x: str) -> str:
    return (f"CASE WHEN json_type({x}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({x} ->> '$' AS BIGINT) "
            f"WHEN json_type({x}) = 'DOUBLE' AND TRY_CAST({x} ->> '$' AS DOUBLE) = floor(TRY_CAST({x} ->> '$' AS DOUBLE)) "
            f"THEN TRY_CAST(TRY_CAST({x} ->> '$' AS DOUBLE) AS BIGINT) END")


_PRODUCTS_SQL = f"""
WITH d AS (SELECT doc_id, CAST(doc AS JSON) AS j FROM account_docs WHERE json_valid(doc)),
a AS (SELECT doc_id, flatten(list_transform({_items_sql('j')}, lambda e: {_items_sql("json_extract(e, '$.Account')")})) AS accs FROM d),
o AS (SELECT doc_id, accs, flatten(list_transform(accs, lambda e: {_items_sql("json_extract(e, '$.Order')")})) AS ords FROM a),
p AS (SELECT doc_id, accs, flatten(list_transform(ords, lambda e: {_items_sql("json_extract(e, '$.Product')")})) AS prods FROM o)
"""

ACCOUNT_PRODUCTS_ROWS_SQL = _PRODUCTS_SQL + f"""
SELECT doc_id, ordinal, json_extract_string(pr, '$."Product Name"') AS product_name,
       {_whole_sql("json_extract(pr, '$.ProductID')")} AS product_id,
       json_extract_string(pr, '$.SKU') AS sku,
       CASE WHEN json_type(json_extract(pr, '$.Price')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(json_extract(pr, '$.Price') ->> '$' AS DOUBLE) END AS price,
       {_whole_sql("json_extract(pr, '$.Quantity')")} AS quantity
FROM (SELECT doc_id, (generate_subscripts(prods, 1) - 1)::INTEGER AS ordinal, unnest(prods) AS pr FROM p)
"""

ACCOUNT_SKU_COLUMN_SQL = f"""
WITH d AS (SELECT doc_id, json_valid(doc) AS parsed, CASE WHEN json_valid(doc) THEN CAST(doc AS JSON) END AS j FROM account_docs),
a AS (SELECT doc_id, parsed, flatten(list_transform({_items_sql('j')}, lambda e: {_items_sql("json_extract(e, '$.Account')")})) AS accs FROM d),
o AS (SELECT doc_id, parsed, flatten(list_transform(accs, lambda e: {_items_sql("json_extract(e, '$.Order')")})) AS ords FROM a),
p AS (SELECT doc_id, parsed, flatten(list_transform(ords, lambda e: {_items_sql("json_extract(e, '$.Product')")})) AS prods FROM o),
s AS (SELECT doc_id, parsed, list_filter(list_transform(prods, lambda x: json_extract_string(x, '$.SKU')), lambda v: v IS NOT NULL) AS skus FROM p)
SELECT doc_id, parsed, CASE WHEN len(skus) > 0 THEN skus END AS skus FROM s
"""

_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"

ACCOUNT_ORDER_VALUE_SQL = _PRODUCTS_SQL + f"""
, v AS (
  SELECT doc_id, accs, prods,
         len(list_filter(prods, lambda x: (json_extract(x, '$.Price') IS NOT NULL AND json_type(json_extract(x, '$.Price')) NOT IN {_NUMBER_TYPES})
                                      OR (json_extract(x, '$.Quantity') IS NOT NULL AND json_type(json_extract(x, '$.Quantity')) NOT IN {_NUMBER_TYPES}))) AS bad
  FROM p)
SELECT doc_id, json_extract_string(accs[1], '$."Account Name"') AS account_name,
       coalesce(list_sum(list_transform(prods, lambda x: coalesce(TRY_CAST(json_extract(x, '$.Price') ->> '$' AS DOUBLE)
                                                                  * TRY_CAST(json_extract(x, '$.Quantity') ->> '$' AS DOUBLE), 0.0))), 0.0) AS total_value
FROM v WHERE bad = 0
"""

ACCOUNT_PRODUCT_PATH_WHOLE_SQL = _PRODUCTS_SQL + f"""
SELECT doc_id, list_transform(prods, lambda pr: struct_pack(
         product_name := json_extract_string(pr, '$."Product Name"'),
         product_id := {_whole_sql("json_extract(pr, '$.ProductID')")},
         sku := json_extract_string(pr, '$.SKU'),
         price := CASE WHEN json_type(json_extract(pr, '$.Price')) IN {_NUMBER_TYPES} THEN TRY_CAST(json_extract(pr, '$.Price') ->> '$' AS DOUBLE) END,
         quantity := {_whole_sql("json_extract(pr, '$.Quantity')")})) AS products
FROM p WHERE len(prods) > 0
"""

ACCOUNT_ORDER_SKUS_NESTED_SQL = _PRODUCTS_SQL.split(",\np AS")[0] + f"""
SELECT doc_id, list_transform(ords, lambda o: list_filter(list_transform({_items_sql("json_extract(o, '$.Product')")},
                                                                     lambda x: json_extract_string(x, '$.SKU')), lambda s: s IS NOT NULL)) AS skus_by_order
FROM o WHERE len(ords) > 0
"""

ASSERT_CONTAINER_KINDS_SQL = """
WITH d AS (SELECT doc_id, CAST(doc AS JSON) AS j FROM account_docs WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'),
k AS (SELECT doc_id, j, json_type(json_extract(j, '$.Account')) AS a, json_type(json_extract(j, '$.Account.Order')) AS o FROM d)
SELECT doc_id, json_extract_string(j, '$.Account."Account Name"') AS account_name,
       CASE WHEN o = 'ARRAY' THEN json_array_length(json_extract(j, '$.Account.Order'))::INTEGER END AS order_count
FROM k WHERE (a IS NULL OR a IN ('NULL', 'OBJECT')) AND (o IS NULL OR o IN ('NULL', 'ARRAY'))
"""

ACCOUNT_ORDERS_UNNEST_NULL_SQL = """
WITH d AS (SELECT doc_id, CAST(doc AS JSON) AS j FROM account_docs WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'),
k AS (SELECT doc_id, json_extract(j, '$.Account.Order') AS o, json_type(json_extract(j, '$.Account.Order')) AS t FROM d)
SELECT doc_id, (generate_subscripts(CAST(o AS JSON[]), 1) - 1)::INTEGER AS order_pos,
       CASE WHEN json_type(unnest(CAST(o AS JSON[]))) = 'OBJECT' THEN json_extract_string(unnest(CAST(o AS JSON[])), '$.OrderID') END AS order_id
FROM k WHERE t = 'ARRAY'
UNION ALL
SELECT doc_id, NULL, NULL FROM k WHERE t IS NOT NULL AND t NOT IN ('NULL', 'ARRAY')
"""

DECODE_ACCOUNT_DOCS_SQL = f"""
WITH d AS (SELECT doc_id, CAST(doc AS JSON) AS j FROM account_docs WHERE json_valid(doc)),
r AS (
  SELECT doc_id, 0 AS elem_pos, j AS e FROM d WHERE json_type(j) = 'OBJECT'
  UNION ALL
  SELECT doc_id, (generate_subscripts(CAST(j AS JSON[]), 1) - 1)::INTEGER, unnest(CAST(j AS JSON[])) FROM d WHERE json_type(j) = 'ARRAY'),
s AS (SELECT doc_id, elem_pos, e, json_extract(e, '$.Account.Order') AS o FROM r WHERE json_type(e) = 'OBJECT')
SELECT doc_id, elem_pos::INTEGER AS elem_pos, json_extract_string(e, '$.Account."Account Name"') AS account_name,
       CASE WHEN o IS NULL THEN 'missing' WHEN json_type(o) = 'NULL' THEN 'null' WHEN json_type(o) = 'ARRAY' THEN 'list'
            WHEN json_type(o) = 'OBJECT' THEN 'object' WHEN json_type(o) = 'VARCHAR' THEN 'string'
            WHEN json_type(o) = 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS order_kind,
       CASE WHEN json_type(o) = 'ARRAY' THEN coalesce(list_sum(list_transform(CAST(o AS JSON[]), lambda x:
            CASE WHEN json_type(json_extract(x, '$.Product')) = 'ARRAY' THEN json_array_length(json_extract(x, '$.Product')) ELSE 0 END)), 0)::BIGINT END
           AS product_count
FROM s
"""

REQUIRE_PRODUCT_QUANTITY_SQL = f"""
WITH d AS (SELECT doc_id, CAST(doc AS JSON) AS j FROM account_docs WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'),
o AS (SELECT doc_id, (generate_subscripts(CAST(json_extract(j, '$.Account.Order') AS JSON[]), 1) - 1)::INTEGER AS order_pos,
             unnest(CAST(json_extract(j, '$.Account.Order') AS JSON[])) AS o
      FROM d WHERE json_type(json_extract(j, '$.Account.Order')) = 'ARRAY'),
p AS (SELECT doc_id, order_pos, (generate_subscripts(CAST(json_extract(o, '$.Product') AS JSON[]), 1) - 1)::INTEGER AS product_pos,
             unnest(CAST(json_extract(o, '$.Product') AS JSON[])) AS p
      FROM o WHERE json_type(json_extract(o, '$.Product')) = 'ARRAY'),
q AS (SELECT *, json_extract(p, '$.Quantity') AS qv,
             CASE WHEN json_type(json_extract(p, '$.Quantity')) IN {_NUMBER_TYPES} THEN TRY_CAST(json_extract(p, '$.Quantity') ->> '$' AS DECIMAL(38,18))
                  WHEN json_type(json_extract(p, '$.Quantity')) = 'VARCHAR'
                       AND regexp_full_match(json_extract(p, '$.Quantity') ->> '$', '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(json_extract(p, '$.Quantity') ->> '$' AS DECIMAL(38,18)) END AS qd
      FROM p)
SELECT doc_id, order_pos, product_pos, {_whole_sql("json_extract(p, '$.ProductID')")} AS product_id,
       CASE WHEN qd = floor(qd) THEN TRY_CAST(qd AS BIGINT) END AS quantity,
       CASE WHEN json_type(json_extract(p, '$.Price')) IN {_NUMBER_TYPES} THEN TRY_CAST(json_extract(p, '$.Price') ->> '$' AS DOUBLE) END AS price
FROM q
WHERE qv IS NOT NULL AND (json_type(qv) = 'NULL' OR (qd IS NOT NULL AND qd = floor(qd) AND TRY_CAST(qd AS BIGINT) IS NOT NULL))
"""
