"""Address histories merged with later records, and overdue lines, against plain Python."""

from collections import Counter

import pytest

from cartwright.operators.carts import unique_cart_lines
from cartwright.operators.shipping import STATUSES
from cartwright.plans import shipping
from tests.brute import decode_shipping

FIELDS = ["address", "city", "zipCode", "state"]
COLUMNS = ["cartId", "version", *FIELDS, "valid_from", "valid_to", "is_current"]


def _ms(df, columns=COLUMNS):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def merged(history, messages):
    """Versions after merging decoded messages into history rows, cart by cart."""
    states = {(r.cartId, r.valid_from): ((), tuple(r[f] for f in FIELDS)) for r in history}
    for r in sorted({(m.partition, m.offset, m.timestamp, m.value) for m in messages}, key=lambda r: r[:2]):
        ok, a = decode_shipping(r[3])
        if ok and a["cartId"] is not None:
            states[a["cartId"], r[2]] = (r[:2], tuple(a[f] for f in FIELDS))
    by_cart = {}
    for (cart, at), (_, address) in sorted(states.items()):
        versions = by_cart.setdefault(cart, [])
        if not versions or versions[-1][1] != address:
            versions.append((at, address))
    return Counter(
        (cart, n, *address, at, after[0] if after else None, after is None)
        for cart, versions in by_cart.items()
        for n, ((at, address), after) in enumerate(zip(versions, [*versions[1:], None], strict=True), 1)
    )


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_merge(spark, folder, request, scratch_dir):
    d = request.getfixturevalue(folder)
    history, messages = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("address_history", "shipping_messages"))
    want = merged(history.collect(), messages.collect())
    assert _ms(shipping.address_history_merge(spark, d)) == want
    # The same in two batches, the later half first, and one of them again.
    shipping.import_address_history(history, scratch_dir)
    cut = messages.approxQuantile("offset", [0.5], 0.0)[0]
    late, early = messages.where(f"offset >= {cut}"), messages.where(f"offset < {cut}")
    for batch, part in enumerate([late, early, early, late], 1):
        shipping.extend_address_history(part, scratch_dir, batch)
    rows = shipping.read_address_history(spark, scratch_dir)
    assert _ms(rows) == want


@pytest.mark.parametrize("as_of", [shipping.AS_OF, 1779000000])
def test_overdue_lines(spark, odd, as_of):
    best = {}
    for e in spark.read.parquet(f"{odd}/shipping_status.parquet").collect():
        if e.status is None or e.changeDate is None:
            continue
        at = e.changeDate // 1000 if e.changeDate > 100_000_000_000 else e.changeDate
        status = e.status.strip(" ").upper().replace(" ", "_")
        rank = STATUSES.index(status) + 1 if status in STATUSES else 0
        if at <= as_of:
            best[e.orderId] = max(best.get(e.orderId, (at, rank, status)), (at, rank, status))
    want = Counter()
    for c in unique_cart_lines(spark.read.parquet(f"{odd}/cart_messages.parquet")).collect():
        status = best.get(c.orderId, (0, 0, None))[2]
        if status and status not in ("DELIVERED", "RETURNED", "CANCELLED") and c.deliveredOn and c.deliveredOn + 86400 <= as_of:
            want[c.cardId, c.line_index, c.orderId, c.userId, c.productId, c.deliveredOn, status, (as_of - c.deliveredOn) // 86400] += 1
    got = shipping.overdue_order_lines(spark, odd, as_of)
    assert _ms(got, got.columns) == want
