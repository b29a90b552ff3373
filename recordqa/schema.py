"""Declarative description of the metadata record model.

Every operator reads its field lists, labels and groupings from here, so no
measurement hard-codes a field.  Field names use the prefixed dialect
(``dc:title``); the bean dialect is mapped onto them by
:func:`recordqa.functions.records.bean_key_to_prefixed`.
"""

from __future__ import annotations

# Entity types of the canonical record, in the order the normalizer emits them.
ENTITY_TYPES = [
    "Proxy", "Aggregation", "AggregatorAggregation", "ProvidedCHO",
    "WebResource", "Agent", "Concept", "Place", "Timespan",
]
CONTEXTUAL_TYPES = ["Agent", "Concept", "Place", "Timespan"]

# Where each entity type lives in the two JSON dialects (top-level keys).
BEAN_LISTS = {
    "Proxy": "proxies",
    "Aggregation": "aggregations",
    "AggregatorAggregation": "aggregatorAggregation",
    "ProvidedCHO": "providedCHOs",
    "Agent": "agents",
    "Concept": "concepts",
    "Place": "places",
    "Timespan": "timespans",
}
PREFIXED_LISTS = {
    "Proxy": "ore:Proxy",
    "Aggregation": "ore:Aggregation",
    "AggregatorAggregation": "edm:AggregatorAggregation",
    "ProvidedCHO": "edm:ProvidedCHO",
    "WebResource": "edm:WebResource",
    "Agent": "edm:Agent",
    "Concept": "skos:Concept",
    "Place": "edm:Place",
    "Timespan": "edm:TimeSpan",
}
# Key of the web resource list nested in a bean aggregation.
BEAN_WEB_RESOURCES = "webResources"
# The proxy side flag: true marks the aggregator's enrichment proxy.
BEAN_SIDE_FLAG = "aggregatorProxy"
SIDE_FLAG = "edm:aggregatorProxy"

# Namespace prefixes of bean keys: a bean key is the namespace followed by the
# capitalised local name (dcTitle -> dc:title, rdaGr2DateOfBirth ->
# rdaGr2:dateOfBirth).
NAMESPACES = ["dcterms", "dc", "edm", "ore", "owl", "rdf", "skos", "foaf", "rdaGr2", "wgs84"]

# Field lists, in schema order.
PROXY_FIELDS = [
    "rdf:about", "dc:title", "dcterms:alternative", "dc:description", "dc:creator",
    "dc:publisher", "dc:contributor", "dc:type", "dc:identifier", "dc:language",
    "dc:coverage", "dcterms:temporal", "dcterms:spatial", "dc:subject", "dc:date",
    "dcterms:created", "dcterms:issued", "dcterms:extent", "dcterms:medium",
    "dcterms:provenance", "dcterms:hasPart", "dcterms:isPartOf", "dc:format",
    "dc:source", "dc:rights", "dc:relation", "edm:isNextInSequence", "edm:type",
    "edm:aggregatorProxy", "edm:year", "edm:userTag", "ore:proxyIn", "ore:proxyFor",
    "dcterms:conformsTo", "dcterms:hasFormat", "dcterms:hasVersion",
    "dcterms:isFormatOf", "dcterms:isReferencedBy", "dcterms:isReplacedBy",
    "dcterms:isRequiredBy", "dcterms:isVersionOf", "dcterms:references",
    "dcterms:replaces", "dcterms:requires", "dcterms:tableOfContents",
    "edm:currentLocation", "edm:hasMet", "edm:hasType", "edm:incorporates",
    "edm:isDerivativeOf", "edm:isRelatedTo", "edm:isRepresentationOf",
    "edm:isSimilarTo", "edm:isSuccessorOf", "edm:realizes", "edm:wasPresentAt",
]
AGENT_FIELDS = [
    "rdf:about", "edm:begin", "edm:end", "edm:hasMet", "edm:isRelatedTo",
    "owl:sameAs", "foaf:name", "dc:date", "dc:identifier", "rdaGr2:dateOfBirth",
    "rdaGr2:placeOfBirth", "rdaGr2:dateOfDeath", "rdaGr2:placeOfDeath",
    "rdaGr2:dateOfEstablishment", "rdaGr2:dateOfTermination", "rdaGr2:gender",
    "rdaGr2:professionOrOccupation", "rdaGr2:biographicalInformation",
    "skos:prefLabel", "skos:altLabel", "skos:note",
]
CONCEPT_FIELDS = [
    "rdf:about", "skos:broader", "skos:narrower", "skos:related", "skos:broadMatch",
    "skos:narrowMatch", "skos:relatedMatch", "skos:exactMatch", "skos:closeMatch",
    "skos:notation", "skos:inScheme", "skos:prefLabel", "skos:altLabel", "skos:note",
]
PLACE_FIELDS = [
    "rdf:about", "wgs84:lat", "wgs84:long", "wgs84:alt", "dcterms:isPartOf",
    "wgs84:pos_lat_long", "dcterms:hasPart", "owl:sameAs", "skos:prefLabel",
    "skos:altLabel", "skos:note",
]
TIMESPAN_FIELDS = [
    "rdf:about", "edm:begin", "edm:end", "dcterms:isPartOf", "dcterms:hasPart",
    "edm:isNextInSequence", "owl:sameAs", "skos:prefLabel", "skos:altLabel", "skos:note",
]
AGGREGATION_FIELDS = [
    "rdf:about", "edm:rights", "edm:provider", "edm:dataProvider", "edm:isShownAt",
    "edm:isShownBy", "edm:object", "edm:hasView", "dc:rights", "edm:ugc",
    "edm:aggregatedCHO", "edm:intermediateProvider",
]
ENTITY_FIELDS = {
    "Proxy": PROXY_FIELDS,
    "Agent": AGENT_FIELDS,
    "Concept": CONCEPT_FIELDS,
    "Place": PLACE_FIELDS,
    "Timespan": TIMESPAN_FIELDS,
    "Aggregation": AGGREGATION_FIELDS,
    "ProvidedCHO": ["rdf:about"],
}

# Proxy fields whose values may point at a contextual entity, in the order in
# which entity linkage checks them.
LINKABLE_FIELDS = [
    "dc:contributor", "dc:publisher", "dc:creator", "dc:subject", "dc:type",
    "edm:hasType", "dc:coverage", "dcterms:spatial", "edm:currentLocation",
    "dc:date", "dcterms:created", "dcterms:issued", "dcterms:temporal", "edm:hasMet",
    "dc:format", "dcterms:conformsTo", "dcterms:medium", "edm:isRelatedTo",
]

# Proxy fields that are not language-bearing literals.
_NOT_MULTILINGUAL = {
    "rdf:about", "edm:isNextInSequence", "edm:type", "edm:aggregatorProxy", "edm:year",
    "edm:userTag", "ore:proxyIn", "ore:proxyFor", "edm:hasMet", "edm:incorporates",
    "edm:isDerivativeOf", "edm:isRepresentationOf", "edm:isSimilarTo",
    "edm:isSuccessorOf", "edm:realizes", "edm:wasPresentAt",
}
MULTILINGUAL_FIELDS = [f for f in PROXY_FIELDS if f not in _NOT_MULTILINGUAL]

# Fields whose instances are checked for language tags: (type, field).
LANGUAGE_FIELDS = (
    [("Proxy", f) for f in MULTILINGUAL_FIELDS]
    + [("Aggregation", f) for f in
       ["edm:provider", "edm:dataProvider", "dc:rights", "edm:intermediateProvider"]]
    + [("Place", f) for f in
       ["dcterms:isPartOf", "dcterms:hasPart", "skos:prefLabel", "skos:altLabel", "skos:note"]]
    + [("Agent", f) for f in AGENT_FIELDS if f not in ("rdf:about", "edm:hasMet",
                                                      "edm:isRelatedTo", "owl:sameAs")]
    + [("Timespan", f) for f in
       ["edm:begin", "edm:end", "dcterms:isPartOf", "dcterms:hasPart",
        "edm:isNextInSequence", "skos:prefLabel", "skos:altLabel", "skos:note"]]
    + [("Concept", f) for f in ["skos:prefLabel", "skos:altLabel", "skos:note"]]
)
LANGUAGE_LABELS = [f"{t}/{f}" for t, f in LANGUAGE_FIELDS]

# Record-level multilinguality measures, in output order.
RECORD_MULTILINGUALITY = [
    "languages_per_property_provider", "languages_per_property_enriched",
    "languages_per_property_record", "tagged_literals_provider",
    "tagged_literals_enriched", "distinct_languages_provider",
    "distinct_languages_enriched", "tagged_literals_record", "distinct_languages_record",
    "literals_per_language_provider", "literals_per_language_enriched",
    "literals_per_language_record",
]
FIELD_METRICS = ["tagged", "languages", "per_language"]

# Proxy fields that describe structure rather than content; patterns leave them out.
STRUCTURAL_FIELDS = ["rdf:about", "ore:proxyFor", "ore:proxyIn", "edm:aggregatorProxy",
                     "edm:isNextInSequence"]
PATTERN_FIELDS = [f for f in PROXY_FIELDS if f not in STRUCTURAL_FIELDS]

SIDES = ["provider", "enriched"]

# Side-cardinality layout: per side, the proxy fields and the fields of every
# contextual entity type the side links to.
SIDE_TYPES = ["Proxy", "Agent", "Concept", "Place", "Timespan"]
SIDE_FIELDS = [(t, f) for t in SIDE_TYPES for f in ENTITY_FIELDS[t]]
SIDE_LABELS = [f"{t}/{f}" for t, f in SIDE_FIELDS]
# The field catalog: every side-cardinality column with its side, in position order.
FIELD_CATALOG = [f"{s}/{label}" for s in SIDES for label in SIDE_LABELS]

# Completeness layout: the object's id, then proxy, aggregation, place, agent,
# timespan and concept fields.
COMPLETENESS_TYPES = ["ProvidedCHO", "Proxy", "Aggregation", "Place", "Agent",
                      "Timespan", "Concept"]
COMPLETENESS_FIELDS = [(t, f) for t in COMPLETENESS_TYPES for f in ENTITY_FIELDS[t]]
COMPLETENESS_LABELS = [f"{t}/{f}" for t, f in COMPLETENESS_FIELDS]

# Completeness categories: each is a list of slots, a slot being filled by any
# one of its fields (completeness labels).  "total" has one slot per field.
_P = "Proxy/"
_A = "Aggregation/"
CATEGORIES = {
    "mandatory": [
        [_P + "dc:title", _P + "dc:description"],
        [_P + "dc:type", _P + "dc:subject", _P + "dc:coverage", _P + "dcterms:spatial",
         _P + "dcterms:temporal"],
        [_P + "edm:type"],
        [_A + "edm:isShownAt", _A + "edm:isShownBy"],
        [_A + "edm:rights"],
        [_A + "edm:provider"],
        [_A + "edm:dataProvider"],
    ],
    "descriptiveness": [[_P + f] for f in [
        "dc:title", "dcterms:alternative", "dc:description", "dc:creator", "dc:language",
        "dc:subject", "dcterms:extent", "dcterms:medium"]],
    "searchability": [[_P + f] for f in [
        "dc:title", "dc:description", "dc:creator", "dc:contributor", "dc:publisher",
        "dc:subject", "dc:type", "dcterms:spatial", "dcterms:temporal"]],
    "contextualization": [[_P + f] for f in [
        "dc:creator", "dc:subject", "dcterms:spatial", "dcterms:temporal",
        "dcterms:provenance", "dcterms:isPartOf", "dc:relation"]],
    "identification": [
        [_P + "dc:title"], [_P + "dc:identifier"], [_P + "dc:type"],
        [_P + "dc:date", _P + "dcterms:created", _P + "dcterms:issued"],
        [_A + "edm:dataProvider"],
    ],
    "browsing": [[_P + f] for f in [
        "dc:creator", "dc:type", "dc:subject", "dcterms:spatial", "dc:date",
        "dcterms:isPartOf"]],
    "viewing": [[_A + f] for f in ["edm:isShownAt", "edm:isShownBy", "edm:object",
                                   "edm:hasView"]],
    "reusability": [
        [_A + "edm:rights"], [_P + "dc:rights"], [_P + "dc:creator"], [_P + "dc:format"],
        [_A + "edm:isShownBy"],
    ],
    "multilinguality": [[_P + f] for f in ["dc:title", "dc:description", "dc:subject",
                                           "dc:language"]],
}
CATEGORY_NAMES = ["total"] + list(CATEGORIES)

# Placeholder strings that count as empty metadata values.
PLACEHOLDERS = ["???", "+++EMPTY+++", "n/a", "-", "[no title]"]
LONG_SUBJECT_CHARS = 50

# Grouping facets: name and dimension keys in group-id order.
DIMENSIONS = ["dataset", "data_provider", "provider", "country", "language"]
FACETS = [
    ("all", []),
    ("c", ["dataset"]),
    ("d", ["data_provider"]),
    ("p", ["provider"]),
    ("cn", ["country"]),
    ("l", ["language"]),
    ("cd", ["dataset", "data_provider"]),
    ("cp", ["dataset", "provider"]),
    ("pd", ["provider", "data_provider"]),
    ("cdp", ["dataset", "data_provider", "provider"]),
]

# MARC fields measured by library-record completeness: control tags, or
# tag$subfield-code.
MARC_FIELDS = ["001", "005", "008", "041$a", "100$a", "100$d", "245$a", "245$b",
               "260$a", "260$c", "500$a", "650$a"]

# Fields scored by value uniqueness and term weights: output name and field.
UNIQUENESS_FIELDS = [("title", "dc:title"), ("alternative", "dcterms:alternative"),
                     ("description", "dc:description")]

# White space trimmed from ids and values (Java's trim set of common characters).
TRIM_CHARS = " \t\n\r\f\u000b"
