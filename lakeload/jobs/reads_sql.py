"""Reference SQL (DuckDB dialect) for the key-set and catalog reads of the published cost table."""

ROWS_BY_ITEM_KEYS_SQL = """
SELECT VendCost_Key, VendCost_VendItem_Key, VendCost_Site_Key, business_date, source FROM cost_snapshots
WHERE VendCost_VendItem_Key IN (SELECT VendCost_VendItem_Key FROM key_requests WHERE VendCost_VendItem_Key IS NOT NULL)"""

ROWS_BY_KEY_TUPLES_SQL = """
SELECT c.VendCost_Key, c.VendCost_VendItem_Key, c.VendCost_Site_Key, c.business_date, c.source FROM cost_snapshots c
WHERE EXISTS (SELECT 1 FROM key_requests k
              WHERE k.VendCost_VendItem_Key = c.VendCost_VendItem_Key AND k.VendCost_Site_Key = c.VendCost_Site_Key)"""

ROWS_PER_KEY_REQUEST_SQL = """
WITH ids AS (SELECT DISTINCT request_id FROM key_requests),
items AS (SELECT DISTINCT request_id, VendCost_VendItem_Key AS i FROM key_requests WHERE VendCost_VendItem_Key IS NOT NULL),
pairs AS (SELECT DISTINCT request_id, VendCost_VendItem_Key AS i, VendCost_Site_Key AS s FROM key_requests
          WHERE VendCost_VendItem_Key IS NOT NULL AND VendCost_Site_Key IS NOT NULL),
by_item AS (SELECT items.request_id, count(*) AS n FROM items JOIN cost_snapshots c ON c.VendCost_VendItem_Key = items.i
            GROUP BY items.request_id),
by_pair AS (SELECT pairs.request_id, count(*) AS n FROM pairs JOIN cost_snapshots c
              ON c.VendCost_VendItem_Key = pairs.i AND c.VendCost_Site_Key = pairs.s
            GROUP BY pairs.request_id)
SELECT ids.request_id, CAST(coalesce(by_item.n, 0) AS BIGINT) AS n_item_rows,
       CAST(coalesce(by_pair.n, 0) AS BIGINT) AS n_tuple_rows
FROM ids LEFT JOIN by_item USING (request_id) LEFT JOIN by_pair USING (request_id)"""

CATALOG_COLUMNS_SQL = """
SELECT VendCost_Key, VendCost_Site_Key, business_date, source FROM cost_snapshots"""
