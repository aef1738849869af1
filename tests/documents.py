"""Order and product messages made up for the tests."""

from __future__ import annotations


def order(catalog='"40718"', country='"001"', number='"000000512093"', quantity='"7"',
          date='"2026-01-10T11:59:00.250000Z"', event='"Order placed"', source='"shop"',
          key=None, audit=None, extra="") -> str:
    """An order as JSON text; each argument is the JSON text of one field."""
    key = key or f'{{"catalog_number": "40718", "country": {country}}}'
    audit = f'{{"event_name": {event}, "source_system": {source}}}' if audit is None else audit
    value = (f'{{"catalog_number": {catalog}, "order_number": {number}, "quantity": {quantity}, '
             f'"sales_date": {date}, "country": {country}{extra}}}')
    return f'{{"key": {key}, "value": {value}' + (f', "audit": {audit}}}' if audit else "}")


def product(registration="reg-1", selling="true", catalog="40718", country="001",
            audit='{"event_name": "Listed", "source_system": "catalog"}') -> str:
    """A product registration as JSON text; ``selling`` and ``audit`` are JSON text."""
    return (f'{{"key": {{"catalog_number": "{catalog}", "country": "{country}"}}, "value": '
            f'{{"catalog_number": "{catalog}", "is_selling": {selling}, "model": "Kettle 2", '
            f'"product_id": "p-88", "registration_id": "{registration}", '
            f'"registration_number": "N-305", "selling_status_date": "2026-01-02T00:00:00.000000Z", '
            f'"country": "{country}"}}, "audit": {audit}}}')
