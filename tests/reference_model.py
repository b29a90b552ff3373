"""A plain-Python model of the record rules, used to check the Spark jobs.

It reads each JSON line on its own, one record at a time, and is written
independently of the Spark expressions so that both can be compared.
"""

import json
import re

NS = re.compile(r"^(dcterms|dc|edm|ore|owl|rdf|skos|foaf|rdaGr2|wgs84)([A-Z].*)$")
BEAN = {"Proxy": "proxies", "Aggregation": "aggregations",
        "AggregatorAggregation": "aggregatorAggregation", "ProvidedCHO": "providedCHOs",
        "Agent": "agents", "Concept": "concepts", "Place": "places", "Timespan": "timespans"}
PREFIXED = {"Proxy": "ore:Proxy", "Aggregation": "ore:Aggregation",
            "AggregatorAggregation": "edm:AggregatorAggregation", "ProvidedCHO": "edm:ProvidedCHO",
            "WebResource": "edm:WebResource", "Agent": "edm:Agent", "Concept": "skos:Concept",
            "Place": "edm:Place", "Timespan": "edm:TimeSpan"}
WS = " \t\n\r\f\x0b"


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(set(keys)) != len(keys):
        raise ValueError("repeated key")
    return dict(pairs)


def parse(line):
    """The record object of a line, or None when the line is not one JSON object."""
    try:
        obj = json.loads(line, object_pairs_hook=_no_dupes)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def _as_list(v):
    if v is None:
        return []
    return v if isinstance(v, list) else [v]


def bean_key(k):
    if k == "aggregatorProxy":
        return "edm:aggregatorProxy"
    m = NS.match(k)
    if not m:
        return k
    rest = m.group(2)
    return f"{m.group(1)}:{rest[0].lower()}{rest[1:]}"


def _text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def instances(v, bean):
    out = []
    for e in _as_list(v):
        items = e if isinstance(e, list) else [e]
        for x in items:
            if x is None:
                continue
            if isinstance(x, dict):
                out.append((_none_or_text(x.get("#value")), _none_or_text(x.get("@lang")),
                            _none_or_text(x.get("@resource"))))
            elif bean and isinstance(x, str) and (x.startswith("http://") or x.startswith("https://")):
                out.append((None, None, x))
            else:
                out.append((_text(x), None, None))
    return out


def _none_or_text(v):
    return None if v is None else _text(v)


def normalize(obj):
    """(record_id, dialect, entities) with entities as dicts like the Spark table."""
    bean = "proxies" in obj
    ident = obj.get("identifier")
    record_id = ident[1:] if isinstance(ident, str) and ident.startswith("/") else (
        ident if isinstance(ident, str) else None)
    ents = []
    for type_ in ["Proxy", "Aggregation", "AggregatorAggregation", "ProvidedCHO", "WebResource",
                  "Agent", "Concept", "Place", "Timespan"]:
        if bean and type_ == "WebResource":
            objs = [w for a in _as_list(obj.get("aggregations")) if isinstance(a, dict)
                    for w in _as_list(a.get("webResources"))]
        else:
            objs = _as_list(obj.get(BEAN[type_] if bean else PREFIXED[type_]))
        objs = [o for o in objs if isinstance(o, dict)]
        for pos, o in enumerate(objs):
            about_key = "about" if bean else "@about"
            about = o.get(about_key)
            if isinstance(about, list):
                about = about[0] if about else None
            fields = {}
            for k, v in o.items():
                if k == about_key or (bean and k == "webResources"):
                    continue
                fields[bean_key(k) if bean else k] = instances(v, bean)
            side = None
            if type_ == "Proxy":
                flag = fields.get("edm:aggregatorProxy") or []
                side = "enriched" if flag and (flag[0][0] or "").lower() == "true" else "provider"
            ents.append({"type": type_, "pos": pos, "about": None if about is None else _text(about),
                         "side": side, "fields": fields})
    return record_id, ("bean" if bean else "prefixed"), ents


def first(ents, type_, side=None):
    for e in ents:
        if e["type"] == type_ and (side is None or e["side"] == side):
            return e
    return None


def trim(s):
    return None if s is None else s.strip(WS)
