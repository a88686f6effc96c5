"""A plain-Python, one-request-at-a-time model of the request jobs.

It reads the same Parquet tables through DuckDB and applies the requests
in (requested_at, request_id) order exactly as the rules describe, keeping
all state in dictionaries. It is slow and single-threaded on purpose: it
is the reference the distributed jobs are compared with.
"""

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import Decimal

from tests.rowcompare import duck
from woodshop.operators.requests import ACTION_KEYS

INT = re.compile(r"^-?[0-9]+$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$")


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def parse_args(raw):
    if raw is None:
        return None
    body = raw.strip()
    if not (body.startswith("{") and body.endswith("}")):
        return None
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    return {k: _text(v) for k, v in obj.items()}


def as_int(v, bits=64):
    if v is None or not INT.match(v.strip()):
        return None
    n = int(v.strip())
    lim = 2 ** (bits - 1)
    return n if -lim <= n < lim else None


def as_date(v):
    if v is None or not DATE.match(v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def as_ts(v):
    if v is None or not TS.match(v):
        return None
    try:
        return dt.datetime.fromisoformat(v)
    except ValueError:
        return None


class Model:
    def __init__(self, folder):
        self.con = duck(folder)

    def q(self, sql):
        return self.con.execute(sql).fetchall()

    def requests(self, *actions):
        rows = self.q("SELECT DISTINCT request_id, requested_at, action, args FROM change_requests")
        out = []
        for rid, at, action, args in rows:
            a = action.strip().lower() if action is not None else None
            if a not in actions:
                continue
            m = parse_args(args)
            if m is None or any(m.get(k) is None for k in ACTION_KEYS[a]):
                continue
            out.append((at, rid, a, m))
        out.sort(key=lambda r: (r[0], r[1]))
        return out

    # ---- stock ----------------------------------------------------------------

    def part_stock(self):
        return {p: (a, mn, mx) for p, a, mn, mx in self.q(
            "SELECT part_id, stock.available_units, stock.min_units, stock.max_units FROM part_master WHERE stock IS NOT NULL")}

    def adjust_part_stock(self):
        stock = {p: s[0] for p, s in self.part_stock().items()}
        out = []
        for _, rid, _, m in self.requests("adjust_part_stock"):
            pid, ch = as_int(m.get("part_id")), as_int(m.get("change"), 32)
            if pid is None or ch is None:
                out.append((rid, pid, ch, None, "bad_value"))
            elif pid not in stock:
                out.append((rid, pid, ch, None, "unknown_part"))
            elif stock[pid] + ch < 0:
                out.append((rid, pid, ch, None, "negative_stock"))
            else:
                stock[pid] += ch
                out.append((rid, pid, ch, stock[pid], "accepted"))
        return out

    def place_part_orders(self):
        offers = {o: (p, s) for o, p, s in self.q("SELECT offer_id, part_id, pack_size FROM supplier_offers")}
        used = defaultdict(int)
        for p, units in self.q(
            "SELECT o.part_id, sum(CAST(pp.pack_quantity AS BIGINT) * COALESCE(o.pack_size, 1)) FROM "
            "(SELECT DISTINCT * FROM part_purchases) pp JOIN supplier_offers o ON o.offer_id = pp.offer_id "
            "WHERE pp.order_delivered IS NULL GROUP BY 1"):
            used[p] += int(units)
        stock = self.part_stock()
        for p, (a, _, _) in stock.items():
            used[p] += a
        out = []
        for _, rid, _, m in self.requests("place_part_order"):
            oid, packs = as_int(m.get("offer_id")), as_int(m.get("packs"))
            part, pack = offers.get(oid, (None, None))
            units = packs * (pack or 1) if (part is not None and packs is not None) else None
            if oid is None or packs is None or packs <= 0:
                out.append((rid, oid, part, units, "bad_value"))
            elif part is None:
                out.append((rid, oid, None, None, "unknown_offer"))
            elif part in stock and stock[part][2] is not None and used[part] + units > stock[part][2]:
                out.append((rid, oid, part, units, "no_space"))
            else:
                if part in stock and stock[part][2] is not None:
                    used[part] += units
                out.append((rid, oid, part, units, "accepted"))
        return out

    # ---- leaves ---------------------------------------------------------------

    def time_off_requests(self):
        staff = {e: a for e, a in self.q("SELECT employee_id, is_active FROM staff_members")}
        listed = defaultdict(list)
        for e, s, en in self.q("SELECT s.employee_id, u.l.start_date, u.l.end_date FROM staff_members s, unnest(s.leaves) u(l)"):
            listed[e].append((s, en))
        accepted = defaultdict(list)
        out = []
        for _, rid, _, m in self.requests("add_time_off"):
            e, s, en, why = as_int(m.get("employee_id")), as_date(m.get("start")), as_date(m.get("end")), m.get("reason")
            if e is None or s is None or en is None:
                out.append((rid, e, s, en, why, "bad_value"))
                continue
            if en < s:
                out.append((rid, e, s, en, why, "end_before_start"))
                continue
            if e in staff and staff[e] is False:
                out.append((rid, e, s, en, why, "inactive_employee"))
                continue
            hit = any(
                ls is not None and (le is None or ls <= le) and s <= (le if le is not None else en) and ls <= en
                for ls, le in listed[e]
            ) or any(s <= ae and as_ <= en for as_, ae in accepted[e])
            if hit:
                out.append((rid, e, s, en, why, "overlap"))
            elif e not in staff:
                out.append((rid, e, s, en, why, "unknown_employee"))
            else:
                accepted[e].append((s, en))
                out.append((rid, e, s, en, why, "accepted"))
        return out

    # ---- orders ---------------------------------------------------------------

    def order_status_changes(self):
        names = {n.strip().lower(): i for i, n in self.q("SELECT code_id, code_name FROM code_lists WHERE list_name = 'order_status'")}
        orders = {o for (o,) in self.q("SELECT DISTINCT order_id FROM furniture_orders")}
        open_rows = defaultdict(list)
        for o, s, st, pl, _ in self.q("SELECT DISTINCT subject_id, status_id, start_date, planned_end_date, row_id "
                                      "FROM status_history WHERE track = 'order' AND end_date IS NULL"):
            open_rows[o].append((s, st, pl))
        out = []
        for now, rid, _, m in self.requests("set_order_status"):
            oid = as_int(m.get("order_id"))
            raw = m.get("status")
            sid = as_int(raw) if raw is not None and INT.match(raw.strip()) else names.get(raw.strip().lower()) if raw else None
            sid = sid if sid is not None and 1 <= sid <= 6 else None
            if sid is None or sid == 2:
                out.append((rid, oid, None, None, "bad_status"))
                continue
            has_end = m.get("planned_end") is not None
            given = as_ts(m.get("planned_end"))
            if oid is None or (has_end and given is None):
                out.append((rid, oid, sid, None, "bad_value"))
                continue
            if any(s == sid and st <= now <= pl for s, st, pl in open_rows[oid]):
                out.append((rid, oid, sid, None, "collision"))
            elif oid not in orders:
                out.append((rid, oid, sid, None, "unknown_order"))
            else:
                planned = given if given is not None else now + dt.timedelta(days=3)
                open_rows[oid] = [(sid, now, planned)]
                out.append((rid, oid, sid, planned, "accepted"))
        return out

    def confirm_orders(self):
        demand = defaultdict(lambda: defaultdict(int))
        for o, p, qty in self.q("SELECT order_id, product_id, quantity FROM (SELECT DISTINCT * FROM order_lines)"):
            demand[o][p] += qty
        stock = {p: a for p, a in self.q("SELECT product_id, stock.available_units FROM product_master WHERE stock IS NOT NULL")}
        out = []
        for _, rid, _, m in self.requests("confirm_order"):
            oid = as_int(m.get("order_id"))
            if oid is None:
                out.append((rid, oid, "bad_value"))
            elif oid not in demand:
                out.append((rid, oid, "empty_order"))
            elif any(stock[p] - q < 0 for p, q in demand[oid].items() if p in stock):
                out.append((rid, oid, "stock_short"))
            else:
                for p, q in demand[oid].items():
                    if p in stock:
                        stock[p] -= q
                out.append((rid, oid, "accepted"))
        return out

    # ---- productions ------------------------------------------------------------

    def start_productions(self):
        runs = {r: (p, q) for r, p, q in self.q("SELECT production_id, product_id, quantity FROM production_runs")}
        hours = {p: h for p, h in self.q("SELECT product_id, needed_hours FROM product_master")}
        recipe = defaultdict(list)
        for p, part, qn in self.q("SELECT p.product_id, u.r.part_id, u.r.quantity_needed FROM product_master p, unnest(p.recipe) u(r)"):
            recipe[p].append((part, qn))
        stock = {p: s[0] for p, s in self.part_stock().items()}
        started = {s for (s,) in self.q("SELECT DISTINCT subject_id FROM status_history WHERE track = 'production' "
                                         "AND end_date IS NULL AND status_id >= 2")}
        out = []
        for now, rid, _, m in self.requests("start_production"):
            pid = as_int(m.get("production_id"))
            if pid not in runs:
                out.append((rid, pid, None, "unknown_production"))
                continue
            prod, qty = runs[pid]
            entries = [(part, qn * qty) for part, qn in recipe.get(prod, []) if part in stock]
            has_end = m.get("planned_end") is not None
            given = as_ts(m.get("planned_end"))
            if pid in started:
                out.append((rid, pid, None, "already_started"))
            elif any(stock[part] < need for part, need in entries):
                out.append((rid, pid, None, "parts_short"))
            elif has_end and given is not None and given <= now:
                out.append((rid, pid, None, "end_in_past"))
            elif has_end and given is None:
                out.append((rid, pid, None, "bad_value"))
            else:
                for part, need in entries:
                    stock[part] -= need
                started.add(pid)
                h = hours.get(prod)
                days = -(-(qty * (h if h is not None else 1)) // 24)
                out.append((rid, pid, given if given is not None else now + dt.timedelta(days=days), "accepted"))
        return out

    def finish_productions(self):
        runs = {r: (p, q) for r, p, q in self.q("SELECT production_id, product_id, quantity FROM production_runs")}
        stocked = {p for (p,) in self.q("SELECT product_id FROM product_master WHERE stock IS NOT NULL")}
        final = {s for (s,) in self.q("SELECT DISTINCT subject_id FROM status_history WHERE track = 'production' AND status_id IN (5, 6)")}
        out = []
        for _, rid, _, m in self.requests("finish_production"):
            pid, fs = as_int(m.get("production_id")), as_int(m.get("final_status"))
            if pid is None or fs is None:
                out.append((rid, pid, None if fs is None else fs, "bad_value", None))
            elif fs not in (5, 6):
                out.append((rid, pid, fs, "not_final", None))
            elif pid in final:
                out.append((rid, pid, fs, "already_final", None))
            elif pid not in runs:
                out.append((rid, pid, fs, "unknown_production", None))
            else:
                final.add(pid)
                prod, qty = runs[pid]
                out.append((rid, pid, fs, "accepted", qty if fs == 5 and prod in stocked else 0))
        return out

    def crew_changes(self):
        crews = {r: [(c["employee_id"], c["hours_logged"]) for c in (crew or [])]
                 for r, crew in self.q("SELECT production_id, crew FROM production_runs")}
        staff = {e for (e,) in self.q("SELECT employee_id FROM staff_members")}
        out = []
        for _, rid, a, m in self.requests("set_crew", "remove_crew", "replace_crew"):
            pid = as_int(m.get("production_id"))
            keys = ["old_employee_id", "new_employee_id"] if a == "replace_crew" else ["employee_id"]
            vals = [as_int(m.get(k)) for k in keys]
            hours = as_int(m.get("hours"))
            bad = pid is None or any(v is None for v in vals) or (
                a == "set_crew" and m.get("hours") is not None and (hours is None or hours < 0))
            crew = crews.get(pid)
            size = len(crew) if crew is not None else None
            if bad:
                out.append((rid, a, "bad_value", size))
                continue
            adding = vals[0] if a == "set_crew" else vals[1] if a == "replace_crew" else None
            if crew is None or (adding is not None and adding not in staff):
                out.append((rid, a, "unknown_reference", size))
                continue
            outcome = "accepted"
            if a == "set_crew":
                e, h = vals[0], hours if hours is not None else 0
                crew = [(x, h) if x == e else (x, y) for x, y in crew] if any(x == e for x, _ in crew) else crew + [(e, h)]
            elif a == "remove_crew":
                crew = [(x, y) for x, y in crew if x != vals[0]]
            else:
                old, new = vals
                if not any(x == old for x, _ in crew):
                    outcome = "old_not_assigned"
                elif any(x == new for x, _ in crew):
                    outcome = "new_already_assigned"
                else:
                    crew = [(new, y) if x == old else (x, y) for x, y in crew]
            crews[pid] = crew
            out.append((rid, a, outcome, len(crew)))
        return out

    # ---- set-based request jobs, applied one request at a time ---------------

    def delete_order_lines(self):
        lines = defaultdict(set)
        for item, o, p in self.q("SELECT DISTINCT item_id, order_id, product_id FROM order_lines"):
            lines[(o, p)].add(item)
        out = []
        for _, rid, _, m in self.requests("delete_order_line"):
            o, p = as_int(m.get("order_id")), as_int(m.get("product_id"))
            if o is None or p is None:
                out.append((rid, o, p, 0))
                continue
            out.append((rid, o, p, len(lines.pop((o, p), set()))))
        return out

    def order_line_overflow(self):
        orders = {o for (o,) in self.q("SELECT order_id FROM furniture_orders")}
        prods = {p: (price, a, mx) for p, price, a, mx in self.q(
            "SELECT product_id, base_price, stock.available_units, stock.max_units FROM product_master WHERE stock IS NOT NULL")}
        dec = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")
        out = []
        for _, rid, _, m in self.requests("add_order_line"):
            o, p, q = as_int(m.get("order_id")), as_int(m.get("product_id")), as_int(m.get("quantity"))
            price_text = m.get("unit_price")
            bad = o is None or p is None or q is None or q <= 0 or (price_text is not None and not dec.match(price_text.strip()))
            space = None
            if p in prods:
                _, a, mx = prods[p]
                space = max(int(Decimal("0.9") * mx - a), 0) if (a is not None and mx is not None) else None
            if bad:
                out.append((rid, "bad_value", space, None, None, None))
            elif o not in orders:
                out.append((rid, "unknown_order", space, None, None, None))
            elif p not in prods:
                out.append((rid, "no_stock", None, None, None, None))
            elif not space:
                out.append((rid, "no_space", space, None, None, None))
            else:
                in_order = min(q, space)
                price = Decimal(price_text.strip()) if price_text is not None else prods[p][0]
                out.append((rid, "accepted", space, in_order, -(-(q - in_order) // space), price))
        return out

    def upsert_supplier_offers(self):
        counts = defaultdict(int)
        for s, p in self.q("SELECT supplier_id, part_id FROM supplier_offers"):
            counts[(s, p)] += 1
        dec = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")
        out = []
        for _, rid, _, m in self.requests("upsert_supplier_offer"):
            s, p = as_int(m.get("supplier_id")), as_int(m.get("part_id"))
            bad = s is None or p is None or any(
                m.get(k) is not None and as_int(m.get(k)) is None for k in ("delivery_days", "pack_size")
            ) or (m.get("price") is not None and not dec.match(m["price"].strip()))
            if bad:
                out.append((rid, s, p, 0, "bad_value"))
            elif counts[(s, p)] > 0:
                out.append((rid, s, p, counts[(s, p)], "updated"))
            elif m.get("price") is None or m.get("delivery_days") is None:
                out.append((rid, s, p, 0, "missing_price_or_days"))
            else:
                counts[(s, p)] = 1
                out.append((rid, s, p, 1, "inserted"))
        return out

    def upsert_recipes(self):
        recipes = defaultdict(list)
        for p, part, qn in self.q("SELECT p.product_id, u.r.part_id, u.r.quantity_needed FROM product_master p, unnest(p.recipe) u(r)"):
            recipes[p].append([part, qn])
        products = {p for (p,) in self.q("SELECT product_id FROM product_master")}
        parts = {p for (p,) in self.q("SELECT part_id FROM part_master")}
        touched = set()
        for _, rid, _, m in self.requests("upsert_recipe"):
            p, part, q = as_int(m.get("product_id")), as_int(m.get("part_id")), as_int(m.get("quantity"))
            if p is None or part is None or q is None or q <= 0 or p not in products or part not in parts:
                continue
            touched.add(p)
            entries = [e for e in recipes[p] if e[0] == part]
            if entries:
                for e in entries:
                    e[1] = q
            else:
                recipes[p].append([part, q])
        return [(p, part, q) for p in touched for part, q in recipes[p]]

    def dictionary_additions(self):
        names = defaultdict(set)
        for ln, n in self.q("SELECT list_name, code_name FROM code_lists WHERE list_name IN ('role', 'product_category')"):
            names[ln].add(n.rstrip().lower())
        lists = {"add_role": ("role", "name"), "add_product_category": ("product_category", "name"),
                 "add_work_place": ("work_place", "description")}
        out = []
        for _, rid, a, m in self.requests(*lists):
            ln, key = lists[a]
            text = m.get(key)
            if text is None or text.strip() == "":
                out.append((rid, ln, text, "missing_key"))
            elif ln != "work_place" and text.rstrip().lower() in names[ln]:
                out.append((rid, ln, text, "duplicate_name"))
            else:
                names[ln].add(text.rstrip().lower())
                out.append((rid, ln, text, "accepted"))
        return out

    def add_part_types(self):
        cats = {}
        for i, n in sorted(self.q("SELECT code_id, code_name FROM code_lists WHERE list_name = 'part_category'")):
            cats.setdefault(n.rstrip().lower(), n)
        out = []
        for _, rid, _, m in self.requests("add_part_type"):
            name, cat = m.get("part_name"), m.get("category_name")
            ints = {k: m.get(k) for k in ("unit_space", "min_units", "max_units")}
            bad = name is None or cat is None or any(v is not None and as_int(v) is None for v in ints.values()) \
                or ints["min_units"] is None or ints["max_units"] is None \
                or (as_int(ints["unit_space"]) if ints["unit_space"] is not None else 1) <= 0 \
                or as_int(ints["min_units"]) < 0
            if bad:
                out.append((rid, name, None, False, "bad_value"))
                continue
            key = cat.rstrip().lower()
            created = key not in cats
            if created:
                cats[key] = cat
            out.append((rid, name, cats[key], created, "accepted"))
        return out

    def add_clients(self):
        out = []
        for _, rid, _, m in self.requests("add_client"):
            is_company = None
            flag = m.get("is_company")
            # Only a JSON boolean counts; the map holds its text.
            if flag in ("true", "false") and self._json_bool(rid, "is_company"):
                is_company = flag == "true"
            if is_company is None:
                out.append((rid, None, None, "bad_value"))
            elif is_company and (m.get("company_name") is None or m.get("nip") is None):
                out.append((rid, True, None, "missing_company_fields"))
            elif not is_company and (m.get("first_name") is None or m.get("last_name") is None):
                out.append((rid, False, None, "missing_person_fields"))
            else:
                name = m["company_name"] if is_company else f"{m['first_name']} {m['last_name']}"
                out.append((rid, is_company, name, "accepted"))
        return out

    def _json_bool(self, rid, key):
        (args,) = self.q(f"SELECT args FROM change_requests WHERE request_id = {rid} LIMIT 1")[0]
        return isinstance(json.loads(args.strip()).get(key), bool)

    def update_clients(self):
        cols = ["email", "phone", "city", "address", "city_code", "company_name", "nip", "first_name", "last_name"]
        clients = {r[0]: dict(zip(cols, r[1:])) for r in self.q(f"SELECT client_id, {', '.join(cols)} FROM customer_accounts")}
        touched = set()
        for _, rid, _, m in self.requests("update_client"):
            c = as_int(m.get("client_id"))
            if c not in clients:
                continue
            touched.add(c)
            row = clients[c]
            for k in cols[:5]:
                if m.get(k) is not None:
                    row[k] = m[k]
            if row["company_name"] is not None:
                for k in ("company_name", "nip"):
                    if m.get(k) is not None:
                        row[k] = m[k]
            elif row["first_name"] is not None:
                for k in ("first_name", "last_name"):
                    if m.get(k) is not None:
                        row[k] = m[k]
        return [(c, *[clients[c][k] for k in cols]) for c in touched]

    def vat_changes(self):
        rates = {}
        top = 0
        for i, r in sorted(self.q("SELECT code_id, rate FROM code_lists WHERE list_name = 'vat'")):
            rates.setdefault(r, i)
            top = max(top, i)
        periods = {p: [[v["vat_id"], v["start_date"], v["end_date"]] for v in (vp or [])]
                   for p, vp in self.q("SELECT product_id, vat_periods FROM product_master")}
        rate_of = {i: r for r, i in rates.items()}
        for i, r in self.q("SELECT code_id, rate FROM code_lists WHERE list_name = 'vat'"):
            rate_of[i] = r
        touched = set()
        ok = re.compile(r"^[0-9]+(\.[0-9]{1,2})?$")
        for at, rid, _, m in self.requests("update_product_vat"):
            p = as_int(m.get("product_id"))
            text = (m.get("rate") or "").strip()
            if p is None or not ok.match(text) or not (0 <= Decimal(text) <= 1):
                continue
            if p not in periods:
                continue
            rate = Decimal(text).quantize(Decimal("0.01"))
            if rate not in rates:
                top += 1
                rates[rate] = top
                rate_of[top] = rate
            vid, day = rates[rate], at.date()
            touched.add(p)
            for per in periods[p]:
                if per[2] is None and per[0] != vid:
                    per[2] = day
            if not any(per[2] is None and per[0] == vid for per in periods[p]):
                periods[p].append([vid, day, None])
        return [(p, v, rate_of.get(v), s, e) for p in touched for v, s, e in periods[p]]

    def upsert_shippers(self):
        ships = {i: (d.strip().lower() if d is not None else None)
                 for i, d in self.q("SELECT code_id, detail FROM code_lists WHERE list_name = 'shipper'")}
        nxt = max(ships, default=0) + 1
        out = []
        for _, rid, _, m in self.requests("upsert_shipper"):
            sid = as_int(m.get("shipper_id"))
            key = m["email"].strip().lower() if m.get("email") is not None else None
            matches = ({sid} if sid in ships else set()) | ({i for i, e in ships.items() if e == key} if key is not None else set())
            if len(matches) > 1:
                out.append((rid, None, "ambiguous_match"))
            elif matches:
                (one,) = matches
                if key is not None:
                    ships[one] = key
                out.append((rid, one, "updated"))
            elif m.get("company_name") is None or m.get("email") is None:
                out.append((rid, None, "missing_fields"))
            else:
                ships[nxt] = key
                nxt += 1
                out.append((rid, None, "inserted"))
        return out

    def _ids(self, sql):
        return {r[0] for r in self.q(sql)}

    def upsert_orders(self):
        orders = self._ids("SELECT order_id FROM furniture_orders")
        clients = self._ids("SELECT client_id FROM customer_accounts")
        staff = self._ids("SELECT employee_id FROM staff_members")
        ships = self._ids("SELECT code_id FROM code_lists WHERE list_name = 'shipper'")
        dec = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")
        out = []
        for _, rid, _, m in self.requests("upsert_order"):
            ints = {k: m.get(k) for k in ("order_id", "client_id", "shipper_id", "supervisor_id")}
            disc = m.get("order_discount")
            bad = any(v is not None and as_int(v) is None for v in ints.values()) or (
                disc is not None and (not dec.match(disc.strip()) or not (0 <= Decimal(disc.strip()) <= 1)))
            v = {k: as_int(x) if x is not None else None for k, x in ints.items()}
            unknown = (v["client_id"] is not None and v["client_id"] not in clients) or (
                v["shipper_id"] is not None and v["shipper_id"] not in ships) or (
                v["supervisor_id"] is not None and v["supervisor_id"] not in staff)
            if bad:
                out.append((rid, None, "bad_value"))
            elif unknown:
                out.append((rid, None, "unknown_reference"))
            elif v["order_id"] in orders:
                out.append((rid, v["order_id"], "updated"))
            elif None in (v["shipper_id"], v["client_id"], v["supervisor_id"]):
                out.append((rid, None, "missing_fields"))
            else:
                out.append((rid, None, "inserted"))
        return out

    def upsert_payments(self):
        pays = self._ids("SELECT DISTINCT u.p.payment_id FROM furniture_orders f, unnest(f.payments) u(p)")
        orders = self._ids("SELECT order_id FROM furniture_orders")
        dec = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")
        out = []
        for _, rid, _, m in self.requests("upsert_payment"):
            pid_t, oid_t, amt = m.get("payment_id"), m.get("order_id"), m.get("amount")
            pid = as_int(pid_t) if pid_t is not None else None
            oid = as_int(oid_t) if oid_t is not None else None
            bad = (pid_t is not None and pid is None) or (oid_t is not None and oid is None) or (
                amt is not None and (not dec.match(amt.strip()) or Decimal(amt.strip()) < 0))
            if bad:
                out.append((rid, None, oid, "bad_value"))
            elif pid in pays:
                out.append((rid, pid, oid, "updated"))
            elif oid_t is None or amt is None:
                out.append((rid, None, oid, "missing_fields"))
            elif oid not in orders:
                out.append((rid, None, oid, "unknown_order"))
            else:
                out.append((rid, None, oid, "inserted"))
        return out

    def upsert_productions(self):
        runs = self._ids("SELECT production_id FROM production_runs")
        prods = self._ids("SELECT product_id FROM product_master")
        staff = self._ids("SELECT employee_id FROM staff_members")
        places = self._ids("SELECT code_id FROM code_lists WHERE list_name = 'work_place'")
        out = []
        for _, rid, _, m in self.requests("upsert_production"):
            keys = ("production_id", "product_id", "quantity", "work_place_id", "supervisor_id")
            raw = {k: m.get(k) for k in keys}
            v = {k: as_int(x) if x is not None else None for k, x in raw.items()}
            bad = any(raw[k] is not None and v[k] is None for k in keys) or (v["quantity"] is not None and v["quantity"] <= 0)
            unknown = (v["product_id"] is not None and v["product_id"] not in prods) or (
                v["supervisor_id"] is not None and v["supervisor_id"] not in staff) or (
                v["work_place_id"] is not None and v["work_place_id"] not in places)
            if bad:
                out.append((rid, None, "bad_value"))
            elif unknown:
                out.append((rid, None, "unknown_reference"))
            elif v["production_id"] in runs:
                out.append((rid, v["production_id"], "updated"))
            elif raw["product_id"] is None or raw["quantity"] is None or raw["supervisor_id"] is None:
                out.append((rid, None, "missing_fields"))
            else:
                out.append((rid, None, "inserted"))
        return out

    def add_employees(self):
        roles = self._ids("SELECT code_id FROM code_lists WHERE list_name = 'role'")
        staff = self._ids("SELECT employee_id FROM staff_members")
        dec = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")
        out = []
        for at, rid, _, m in self.requests("add_employee"):
            need = ("first_name", "last_name", "base_salary", "role_id", "email", "phone")
            sal = m.get("base_salary")
            hired_t = m.get("hired_date")
            if any(m.get(k) is None for k in need):
                out.append((rid, m.get("email"), None, "missing_key"))
            elif not dec.match(sal.strip()) or Decimal(sal.strip()) < 0 or (hired_t is not None and as_date(hired_t) is None):
                out.append((rid, m.get("email"), None, "bad_value"))
            elif as_int(m["role_id"]) not in roles:
                out.append((rid, m.get("email"), None, "unknown_role"))
            elif m.get("supervisor_id") is not None and as_int(m["supervisor_id"]) not in staff:
                out.append((rid, m.get("email"), None, "unknown_supervisor"))
            else:
                out.append((rid, m.get("email"), as_date(hired_t) if hired_t is not None else at.date(), "accepted"))
        return out

    def update_employees(self):
        staff = {e: {"is_active": a, "leaves": [[lv["start_date"], lv["end_date"]] for lv in (ls or [])]}
                 for e, a, ls in self.q("SELECT employee_id, is_active, leaves FROM staff_members")}
        touched = set()
        for at, rid, _, m in self.requests("update_employee"):
            e = as_int(m.get("employee_id"))
            if e not in staff:
                continue
            touched.add(e)
            flag = m.get("is_active")
            if flag in ("true", "false"):
                staff[e]["is_active"] = flag == "true"
            if flag == "false":
                day = at.date()
                kept = []
                for s, en in staff[e]["leaves"]:
                    if s is not None and s > day:
                        continue
                    if s is not None and en is not None and s <= day < en:
                        en = day
                    kept.append([s, en])
                staff[e]["leaves"] = kept
        out = []
        for e in touched:
            rows = staff[e]["leaves"] or [[None, None]]
            out.extend((e, staff[e]["is_active"], s, en) for s, en in rows)
        return out

    def upsert_products(self):
        prods = self._ids("SELECT product_id FROM product_master")
        dec = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")
        out = []
        for _, rid, _, m in self.requests("upsert_product"):
            ints = ("product_id", "category_id", "needed_hours", "unit_space", "min_units", "max_units")
            bad = any(m.get(k) is not None and as_int(m[k]) is None for k in ints) or any(
                m.get(k) is not None and not dec.match(m[k].strip()) for k in ("base_price", "vat_rate")) or (
                m.get("is_active") is not None and m["is_active"] not in ("true", "false"))
            mn = as_int(m["min_units"]) if m.get("min_units") is not None else 10
            mx = as_int(m["max_units"]) if m.get("max_units") is not None else 100
            pid = as_int(m["product_id"]) if m.get("product_id") is not None else None
            price = Decimal(m["base_price"].strip()) if m.get("base_price") is not None and not bad else None
            if bad:
                out.append((rid, None, "bad_value"))
            elif mx < mn:
                out.append((rid, None, "bad_limits"))
            elif pid in prods:
                out.append((rid, pid, "updated"))
            elif m.get("product_name") is None or price is None or price < 0 or m.get("category_id") is None \
                    or m.get("needed_hours") is None:
                out.append((rid, None, "bad_new_product"))
            else:
                out.append((rid, None, "inserted"))
        return out

    def upsert_suppliers(self):
        sups = [[n, d.strip().lower() if d is not None else None]
                for n, d in self.q("SELECT code_name, detail FROM code_lists WHERE list_name = 'supplier'")]
        for _, rid, _, m in self.requests("upsert_supplier"):
            name, mail = m.get("company_name"), m.get("email")
            if name is None or mail is None or name.strip() == "" or mail.strip() == "":
                continue
            key = mail.strip().lower()
            hits = [s for s in sups if s[1] == key]
            if hits:
                for s in hits:
                    s[0] = name
            else:
                sups.append([name, key])
        counts = defaultdict(int)
        for n, k in sups:
            counts[(k, n)] += 1
        return [(k, n, c) for (k, n), c in counts.items()]
