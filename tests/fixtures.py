"""A hand-sized staging set whose load results were worked out by hand.

Names, cities and ids are made up for the tests.  Columns follow the staging
schemas; orders list (id, customer, status, purchase, approved, carrier,
delivered, estimated); items (order, item number, product, seller); reviews
(id, order, score, title, message, created).
"""

import datetime as dt

from tests.conftest import ts

LOAD_DATE = dt.date(2024, 1, 1)

CUSTOMERS = [
    ("c1", "u1", None, "  Sao Paulo ", "SP"),
    ("c2", "u1", None, "CAMPINAS", "SP"),
    ("c3", "u3", None, "Niterói", "RJ"),
    ("c4", "u4", None, None, "MG"),
]
PRODUCTS = [
    ("p1", "brinquedos", None, 100, 10, 5, 8),
    ("p2", "pc_gamer", None, 900, 40, 30, 20),
    ("p3", None, None, None, None, None, None),
]
TRANSLATION = [("brinquedos", "toys")]
SELLERS = [("s1", None, " Curitiba", "PR"), ("s2", None, "SANTOS", "SP")]


def _order(oid, cid, status, purchase, delivered, estimated):
    return (oid, cid, status, ts(purchase), None, None, ts(delivered), ts(estimated))


ORDERS = [
    _order("o1", "c1", "delivered", "2018-01-07 23:50:00", "2018-01-15 10:00:00", "2018-01-20 00:00:00"),
    _order("o2", "c2", "delivered", "2018-01-07 08:00:00", "2018-01-20 23:59:00", "2018-01-20 00:00:00"),
    _order("o3", "c3", "delivered", "2018-04-02 09:00:00", "2018-04-23 00:01:00", "2018-04-20 00:00:00"),
    _order("o4", "c4", "shipped", "2017-12-30 12:00:00", None, "2018-01-15 00:00:00"),
    _order("o5", "c1", "canceled", "2018-05-01 10:00:00", None, "2018-05-20 00:00:00"),
    _order("o6", "c3", "created", None, None, None),
]
ITEMS = [
    ("o1", 1, "p1", "s1"),
    ("o1", 2, "p1", "s1"),
    ("o1", 3, "p2", "s2"),
    ("o2", 1, "p1", "s1"),
    ("o3", 1, "p3", "s2"),
    ("o4", 1, "p2", "s1"),
    ("o4", 2, "p9", "s1"),
    ("o6", 1, "p1", "s1"),
]


def _review(rid, oid, score, message, created):
    return (rid, oid, score, None, message, ts(created))


REVIEWS = [
    _review("r1", "o1", 5, "ótimo", "2018-01-16 00:00:00"),
    _review("r2", "o2", 4, "   ", "2018-01-21 00:00:00"),
    _review("r3", "o3", 1, "atrasou", "2018-04-24 00:00:00"),
    _review("r4", "o3", 2, None, "2018-04-25 00:00:00"),
    _review("r5", "o4", 3, "", "2018-01-17 00:00:00"),
    _review("r6", "o5", 1, None, "2018-05-22 00:00:00"),
    _review("r7", "o6", 5, None, "2018-06-01 00:00:00"),
]


def golden_tables(**changes):
    tables = {
        "stg_customers": list(CUSTOMERS),
        "stg_products": list(PRODUCTS),
        "stg_category_translation": list(TRANSLATION),
        "stg_sellers": list(SELLERS),
        "stg_orders": list(ORDERS),
        "stg_order_items": list(ITEMS),
        "stg_reviews": list(REVIEWS),
    }
    tables.update(changes)
    return tables
