"""Message contracts: the declared shape of order, product and merged records.

A contract names the three required objects of a document (``key``,
``value`` and ``audit``), the fields each must hold, and the checks on those
fields: whole-string patterns, code-point lengths and boolean fields. Every
declared field is required (non-null; an empty string passes) and a field is
only checked when its parent object is present.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Whole-string patterns of the contracts.
CATALOG_NUMBER_PATTERN = "^[0-9]{5}$"
ORDER_NUMBER_PATTERN = "^[0-9]+$"
QUANTITY_PATTERN = "^[1-9][0-9]*$"

# The date layout the contracts declare for sales and selling-status dates.
# It is documentation only: dates are carried as text and never rejected.
DATE_LAYOUT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSZ"


@dataclass(frozen=True)
class Contract:
    name: str
    objects: tuple[tuple[str, tuple[str, ...]], ...]
    patterns: dict[str, str] = field(default_factory=dict)
    lengths: dict[str, tuple[int, int]] = field(default_factory=dict)
    booleans: frozenset[str] = frozenset()

    @property
    def object_names(self) -> list[str]:
        return [name for name, _ in self.objects]

    @property
    def field_paths(self) -> list[str]:
        return [f"{obj}.{f}" for obj, fields in self.objects for f in fields]



KEY_FIELDS = ("catalog_number", "country")
AUDIT_FIELDS = ("event_name", "source_system")

ORDER = Contract(
    name="order",
    objects=(
        ("key", KEY_FIELDS),
        ("value", ("catalog_number", "order_number", "quantity", "sales_date", "country")),
        ("audit", AUDIT_FIELDS),
    ),
    patterns={
        "key.catalog_number": CATALOG_NUMBER_PATTERN,
        "value.catalog_number": CATALOG_NUMBER_PATTERN,
        "value.order_number": ORDER_NUMBER_PATTERN,
        "value.quantity": QUANTITY_PATTERN,
    },
)

PRODUCT = Contract(
    name="product",
    objects=(
        ("key", KEY_FIELDS),
        ("value", ("catalog_number", "is_selling", "model", "product_id", "registration_id",
                   "registration_number", "selling_status_date", "country")),
        ("audit", AUDIT_FIELDS),
    ),
    lengths={"key.catalog_number": (5, 5), "value.catalog_number": (5, 5)},
    booleans=frozenset({"value.is_selling"}),
)

MERGED = Contract(
    name="merged",
    objects=(
        ("key", KEY_FIELDS),
        ("value", ("catalog_number", "order_number", "quantity", "sales_date", "is_selling",
                   "model", "product_id", "registration_id", "registration_number",
                   "selling_status_date", "country")),
        ("audit", AUDIT_FIELDS),
    ),
    patterns=dict(ORDER.patterns),
    booleans=frozenset({"value.is_selling"}),
)

CONTRACTS = {c.name: c for c in (ORDER, PRODUCT, MERGED)}
