"""Synthetic test data for a small shop: stored raw rows and one delivery of CSV files."""

from orderloom.model.raw import RAW
from tests.support import table

STORED_ROWS = {
    "orders": [
        ("o1", "c1", "delivered", "2024-01-01", None, None, "2024-01-05", "2024-01-10")
    ],
    "order_items": [("o1", 1, "p1", "s1", None, "10.00", "1.00")],
    "payments": [("o1", 1, "boleto", 1, "11.00")],
    "reviews": [("r1", "o1", 5)],
    "customers": [("c1", "u1", 1001, "rio", "RJ")],
    "sellers": [("s1", 1001, "rio", "RJ")],
    "products": [("p1", "cama")],
    "category_translation": [("cama", "bed")],
    "geolocation": [(1001, 1.0, None, "rio", "RJ"), (1001, 3.0, None, "Río", "RJ")],
}

DELIVERY_FILES = {
    "orders/week1.csv": (
        "order_id,customer_id\n"
        "o1,c1,canceled,2024-01-01,,,,2024-01-10\n"
        "o2,c1,delivered,2024-01-02,,,2024-01-12 08:00:00,2024-01-10\n"
        "o3,c2,delivered,2024-01-02,,,2024-01-04,2024-01-10\n"
        "o4,c1,delivered,soon,,,,2024-01-10\n"
    ),
    "order_items/week1.csv": 'o2,1,p1,s1,,"20,50",2\no2,01,p1,s1,,20.5,2\no3,1,p1,s1,,5,0\n',
    "reviews/week1.csv": 'r2,o2,1,,"too\nlate",,2024-02-02\nr2,o2,3,,,,2024-02-01\nr3,o2\n',
    "customers/week1.csv": "c2,u2,1001,rio,RJX\n",
    "category_translation/week1.csv": "column1,column2\nCAMÁ ,bedding\npet,pets\n",
    "geolocation/week1.csv": "01001,1,,RIO ,rj\n1001,5,,rio,RJ\n1001,5,,rio,RJ\n",
}


def make_stored_tables(spark, **extra_rows):
    """Build the raw layer DataFrames, appending any `extra_rows` given for each table."""
    return {
        name: table(spark, spec, *STORED_ROWS[name], *extra_rows.get(name, []))
        for name, spec in RAW.items()
    }
