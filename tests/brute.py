"""A sequential, row-at-a-time application of the change sets, for tests only.

It follows the statement-by-statement rules literally (one change after the
other, in seq order) over small tables held in Python dicts, so it is an
independent check of the set-based replay.
"""

from __future__ import annotations

from decimal import Decimal

from helpers import duck

KEYS = {"product_changes": ("product_id",), "customer_changes": ("customer_id",),
        "order_changes": ("order_id",), "line_changes": ("order_id", "product_id")}


def valid_changes(root: str, source: str) -> list[dict]:
    """Valid changes of one change set, each seq once, in seq order."""
    con = duck(root)
    rows = con.execute(f"SELECT DISTINCT seq, ts, op, before, after FROM {source} ORDER BY seq").fetchall()
    keys = KEYS[source]
    out, seen = [], set()
    for seq, ts, op, before, after in rows:
        if seq in seen:
            continue
        ok = ((op == "I" and before is None and after is not None)
              or (op == "D" and before is not None and after is None)
              or (op == "U" and before is not None and after is not None))
        for img in (before, after):
            if img is not None and any(img[k] is None for k in keys):
                ok = False
        if ok:
            seen.add(seq)
            out.append({"seq": seq, "ts": ts, "op": op, "before": before, "after": after})
    return out


def key(img: dict, keys) -> tuple:
    return tuple(img[k] for k in keys)


def apply_products(changes, products: dict, sold: set):
    """Returns (state, history rows, delete decisions, timeline of (seq, pid, exists, price))."""
    state = dict(products)
    logged, history, deletes, timeline = set(), [], [], []
    for c in changes:
        b, a, op = c["before"], c["after"], c["op"]
        if op == "I":
            k = a["product_id"]
            if k not in state:
                state[k] = a
                timeline.append((c["seq"], k, True, a["price"]))
        elif op == "D":
            k = b["product_id"]
            allowed = k in state and k not in sold and k not in logged
            deletes.append((c["seq"], k, allowed))
            if allowed:
                del state[k]
                timeline.append((c["seq"], k, False, None))
        else:
            k1, k2 = b["product_id"], a["product_id"]
            if k1 == k2:
                if k1 in state:
                    old = state[k1]["price"]
                    state[k1] = a
                    timeline.append((c["seq"], k1, True, a["price"]))
                    if old is not None and a["price"] is not None and old != a["price"]:
                        history.append((c["seq"], k1, c["ts"], old, a["price"]))
                        logged.add(k1)
            elif k1 in state and k2 not in state and k1 not in sold and k1 not in logged:
                del state[k1]
                state[k2] = a
                timeline.append((c["seq"], k1, False, None))
                timeline.append((c["seq"], k2, True, a["price"]))
    return state, history, deletes, timeline


def apply_keyed(changes, rows: dict, keys, can_remove, refs_ok):
    """Generic statement-by-statement apply; returns (state, applied changes)."""
    state = dict(rows)
    applied = []
    for c in changes:
        b, a, op = c["before"], c["after"], c["op"]
        if op == "I":
            k = key(a, keys)
            if k not in state and refs_ok(a, c):
                state[k] = a
                applied.append(c)
        elif op == "D":
            k = key(b, keys)
            if k in state and can_remove(k):
                del state[k]
                applied.append(c)
        else:
            k1, k2 = key(b, keys), key(a, keys)
            if k1 == k2:
                if k1 in state and refs_ok(a, c):
                    state[k1] = a
                    applied.append(c)
            elif k1 in state and k2 not in state and can_remove(k1) and refs_ok(a, c):
                del state[k1]
                state[k2] = a
                applied.append(c)
    return state, applied


def product_state_at(timeline, products: dict):
    """A function (pid, seq) -> (exists, price) from the product timeline."""
    by_pid = {}
    for seq, pid, exists, price in sorted(timeline):
        by_pid.setdefault(pid, []).append((seq, exists, price))

    def at(pid, seq):
        cur = (pid in products, products[pid]["price"] if pid in products else None)
        for s, exists, price in by_pid.get(pid, []):
            if s < seq:
                cur = (exists, price)
        return cur
    return at


def apply_lines(changes, lines: dict, orders: set, product_at):
    """Lines keyed (order, product) with values (quantity, unit_price, total)."""
    def priced(a, c):
        exists, price = product_at(a["product_id"], c["seq"])
        total = None if price is None or a["quantity"] is None else (price * a["quantity"]).quantize(Decimal("0.01"))
        return {"order_id": a["order_id"], "product_id": a["product_id"], "quantity": a["quantity"],
                "unit_price": price, "total_price": total}

    def refs_ok(a, c):
        return a["order_id"] in orders and product_at(a["product_id"], c["seq"])[0]

    priced_changes = []
    for c in changes:
        c = dict(c)
        if c["after"] is not None:
            c["after"] = priced(c["after"], c)
        priced_changes.append(c)
    return apply_keyed(priced_changes, lines, ("order_id", "product_id"), lambda k: True, refs_ok)


def apply_all(root: str, products: dict, customers: dict, orders: dict, lines: dict, zips: set,
              after: int = -1, upto: float = float("inf"), logged: set | None = None, had_lines: set | None = None,
              trace: list | None = None, sales: dict | None = None):
    """All four change sets in one seq order, each check against the current state.

    Only seqs above ``after`` and up to ``upto`` count; ``logged`` holds products with earlier price
    changes, and every order that gets a line is added to ``had_lines``. ``trace`` gets (kind, seq, ts,
    product, price or quantity) for each state a product takes and each inserted line, ``sales`` the (ts, seq)
    of the last change that set each line. Returns (products, customers, orders, lines, history), keyed like the inputs.
    """
    P, C, O, L = dict(products), dict(customers), dict(orders), dict(lines)
    per_product, per_order, per_customer = {}, {}, {}

    def bump(counter, k, d):
        if k is not None:
            counter[k] = counter.get(k, 0) + d

    for (o, p) in L:
        bump(per_product, p, 1)
        bump(per_order, o, 1)
    for o in O.values():
        bump(per_customer, o["customer_id"], 1)
    logged, history = set() if logged is None else logged, []
    merged = sorted(((c, s) for s in KEYS for c in valid_changes(root, s) if after < c["seq"] <= upto),
                    key=lambda t: t[0]["seq"])
    for c, source in merged:
        b, a, op = c["before"], c["after"], c["op"]

        def note(kind, product, value=None, c=c):
            if trace is not None:
                trace.append((kind, c["seq"], c["ts"], product, value))

        if source == "product_changes":
            if op == "I":
                if a["product_id"] not in P:
                    P[a["product_id"]] = a
                    note("price", a["product_id"], a["price"])
            elif op == "D":
                k = b["product_id"]
                if k in P and not per_product.get(k) and k not in logged:
                    del P[k]
                    note("gone", k)
            elif b["product_id"] == a["product_id"]:
                k = a["product_id"]
                if k in P:
                    old = P[k]["price"]
                    P[k] = a
                    note("price", k, a["price"])
                    if old is not None and a["price"] is not None and old != a["price"]:
                        history.append((c["seq"], k, c["ts"], old, a["price"]))
                        logged.add(k)
            else:
                k1, k2 = b["product_id"], a["product_id"]
                if k1 in P and k2 not in P and not per_product.get(k1) and k1 not in logged:
                    del P[k1]
                    P[k2] = a
                    note("gone", k1)
                    note("price", k2, a["price"])
        elif source == "customer_changes":
            k1 = None if b is None else (b["customer_id"],)
            k2 = None if a is None else (a["customer_id"],)
            if a is not None and a["zip"] is not None and a["zip"] not in zips:
                continue
            if op == "I":
                if k2 not in C:
                    C[k2] = a
            elif op == "D":
                if k1 in C and not per_customer.get(k1[0]):
                    del C[k1]
            elif k1 == k2:
                if k1 in C:
                    C[k1] = a
            elif k1 in C and k2 not in C and not per_customer.get(k1[0]):
                del C[k1]
                C[k2] = a
        elif source == "order_changes":
            k1 = None if b is None else (b["order_id"],)
            k2 = None if a is None else (a["order_id"],)
            refs = a is not None and (a["customer_id"] is None or (a["customer_id"],) in C)
            if op == "I":
                if k2 not in O and refs:
                    O[k2] = a
                    bump(per_customer, a["customer_id"], 1)
            elif op == "D":
                if k1 in O and not per_order.get(k1[0]):
                    bump(per_customer, O.pop(k1)["customer_id"], -1)
            elif k1 == k2:
                if k1 in O and refs:
                    bump(per_customer, O[k1]["customer_id"], -1)
                    O[k1] = a
                    bump(per_customer, a["customer_id"], 1)
            elif k1 in O and k2 not in O and not per_order.get(k1[0]) and refs:
                bump(per_customer, O.pop(k1)["customer_id"], -1)
                O[k2] = a
                bump(per_customer, a["customer_id"], 1)
        else:
            k1 = None if b is None else (b["order_id"], b["product_id"])
            k2 = None if a is None else (a["order_id"], a["product_id"])
            row = None
            if a is not None:
                price = P[a["product_id"]]["price"] if a["product_id"] in P else None
                q = a["quantity"]
                total = None if price is None or q is None else (price * q).quantize(Decimal("0.01"))
                row = {"order_id": a["order_id"], "product_id": a["product_id"], "quantity": q,
                       "unit_price": price, "total_price": total}
            refs = a is not None and (a["order_id"],) in O and a["product_id"] in P

            def put(k, c=c):
                L[k] = row
                if sales is not None:
                    sales[k] = c["ts"], c["seq"]

            def add(k):
                put(k)
                if had_lines is not None:
                    had_lines.add(k[0])
                bump(per_order, k[0], 1)
                bump(per_product, k[1], 1)

            def remove(k):
                del L[k]
                bump(per_order, k[0], -1)
                bump(per_product, k[1], -1)

            if op == "I":
                if k2 not in L and refs:
                    add(k2)
                    note("line", k2[1], a["quantity"])
            elif op == "D":
                if k1 in L:
                    remove(k1)
            elif k1 == k2:
                if k1 in L and refs:
                    put(k1)
            elif k1 in L and k2 not in L and refs:
                remove(k1)
                add(k2)
    return P, C, O, L, history


def admit(root: str, products: dict, customers: dict, orders: dict) -> tuple[dict, dict, list, list, list]:
    """Each unit's decision and row counts, the rows of rejected units, and the accepted
    customers, orders and lines."""
    units = {}
    for txn, kind, c, o, ln, _ in duck(root).execute(
            "SELECT DISTINCT txn_id, kind, customer_row, order_row, line_row, ts FROM txn_rows").fetchall():
        rows = units.setdefault(txn, {"customer": [], "order": [], "line": []})
        row = {"customer": c, "order": o, "line": ln}[kind]
        rows[kind].append(row)
    inserts = {}
    for txn, rows in units.items():
        for kind in ("customer", "order"):
            for i in {r[f"{kind}_id"] for r in rows[kind]}:
                inserts[kind, i] = inserts.get((kind, i), 0) + 1
    decisions, new = {}, ([], [], [])
    for txn, rows in units.items():
        own_c, own_o = ([r[f"{kind}_id"] for r in rows[kind]] for kind in ("customer", "order"))
        pairs = [(r["order_id"], r["product_id"]) for r in rows["line"]]
        fine = (all(i is not None and (i,) not in customers and inserts["customer", i] == 1 for i in own_c)
                and all(i is not None and (i,) not in orders and inserts["order", i] == 1 for i in own_o)
                and all(len(x) == len(set(x)) for x in (own_c, own_o, pairs))
                and all(r["customer_id"] is None or (r["customer_id"],) in customers or r["customer_id"] in own_c for r in rows["order"])
                and all(o in own_o and p in products for o, p in pairs)
                and all(r["quantity"] is not None and r["quantity"] >= 1 for r in rows["line"]))
        decisions[txn] = (fine, *(len(rows[k]) for k in ("customer", "order", "line")))
        for kept, kind in zip(new, ("customer", "order", "line")):
            kept += rows[kind] if fine else []
    return decisions, units, *new
