"""Signature rules for license detection, covering the names, URLs and clauses of well-known licenses.

Patterns match whole words in normalized text (lowercase words separated by single spaces, so "GPL-2.0+" becomes
"gpl 2 0"). Each entry has a label, prefilter keywords and a pattern; every match must contain at least one keyword.
Tiers are listed in descending priority. A rule without a label only suppresses overlapping matches.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A license signature. ``confidence``, from 0 to 1, is how reliably a match indicates that the license applies."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


def _build_tier(
    priority: int, confidence: float, *entries: tuple[str | None, str, str]
) -> tuple[Rule, ...]:
    return tuple(
        Rule(label, tuple(keywords.split()), pattern, priority, confidence)
        for label, keywords, pattern in entries
    )


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_GNU = f"general public {_LICENSE}(?: as published by the free software foundation)?(?: either)?"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_CC_URL = "creativecommons org licenses"

NEGATION_RULES = _build_tier(
    60,
    0.0,
    (
        None,
        "under",
        "(?:not|never|no longer) (?:licen[cs]ed|released|available) under(?: the| an?)?(?: gnu)? [^ ]+",
    ),
    (None, "domain", "(?:not|never|no longer) (?:yet )?in the public domain"),
    (
        None,
        "compatible incompatible",
        "(?:in)?compatible with(?: the)?(?: gnu)? [al]?gpl(?:v[23])?",
    ),
    (None, "compatible incompatible", "[al]?gpl(?:v[23])? (?:in)?compatible"),
    (None, "domain", "public domain (?:names?|registry|registrar)"),
)

CLAUSE_RULES = _build_tier(
    50,
    1.0,
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "hereby",
        "for any purpose with or without fee is hereby granted provided that the above copyright",
    ),
    (
        "0bsd",
        "hereby",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "may (?:not )?be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "apache-2.0",
        "compliance",
        "you may not use this file except in compliance with the license",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "bsl-1.0",
        "organization",
        "granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    (
        "postgresql",
        "agreement",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "supporting",
        "copyright notice and this permission notice appear in supporting documentation",
    ),
    ("ncsa", "deal", "to deal with the software without restriction"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsful",
        "unlimited",
        "the free software foundation gives unlimited permission to copy",
    ),
    (
        "perl",
        "perl",
        "under the same terms as (?:perl itself|the perl 5 programming language)",
    ),
    (
        "verbatim",
        "verbatim",
        "verbatim copying and distribution of this entire [a-z]+ (?:is|are) permitted",
    ),
    (
        "classpath-exception",
        "independent",
        "permission to link this library with independent modules",
    ),
    (
        "commons-clause",
        "sell",
        "the license does not grant to you the right to sell the software",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:book|publication|work|document|site|website) may be reproduced",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction|distribution)(?: [^ ]+){0,8} prohibited",
    ),
)

VARIANT_RULES = _build_tier(
    40,
    0.95,
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by", "cc", "cc by [1-4] [05]"),
    ("cc-by-nc-nd", "attribution", f"(?:creative commons )?attribution {_NC} {_ND}"),
    ("cc-by-nc-sa", "attribution", f"(?:creative commons )?attribution {_NC} {_SA}"),
    ("cc-by-nc", "attribution", f"(?:creative commons )?attribution {_NC}"),
    ("cc-by-nd", "attribution", f"(?:creative commons )?attribution {_ND}"),
    ("cc-by-sa", "attribution", f"(?:creative commons )?attribution {_SA}"),
    ("cc-by", "attribution", _CC),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_URL} by nc nd"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_URL} by nc sa"),
    ("cc-by-nc", "creativecommons", f"{_CC_URL} by nc"),
    ("cc-by-nd", "creativecommons", f"{_CC_URL} by nd"),
    ("cc-by-sa", "creativecommons", f"{_CC_URL} by sa"),
    ("cc-by", "creativecommons", f"{_CC_URL} by"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("cc0", "cc0", "cc0 1 0(?: universal)?(?: public domain dedication)?"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc",
        "namensnennung",
        "namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung)",
    ),
    ("cc-by-nd", "namensnennung", "namensnennung keine bearbeitung(?:en)?"),
    (
        "cc-by-sa",
        "partage",
        f"(?:{_CC}|attribution|paternité) partage dans les mêmes conditions",
    ),
    (
        "cc-by-nc",
        "commerciale",
        f"(?:{_CC}|attribution|paternité) pas d[ ’]utilisation commerciale",
    ),
    (
        "cc-by-nd",
        "modification",
        f"(?:{_CC}|attribution|paternité) pas de modification",
    ),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-nd",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) sin ?(?:derivadas|obra ?derivada)",
    ),
    ("agpl-3.0", "affero", f"affero {_GNU} {_VERSION_PREFIX}3"),
    ("lgpl-3.0", "lesser", f"lesser {_GNU} {_VERSION_PREFIX}3"),
    ("lgpl-2.1", "lesser", f"lesser {_GNU} {_VERSION_PREFIX}2 1"),
    ("lgpl-2.0", "library", f"library {_GNU} {_VERSION_PREFIX}2"),
    ("gpl-3.0", "general", f"{_GNU} {_VERSION_PREFIX}3"),
    ("gpl-2.0", "general", f"(?<!lesser ){_GNU} {_VERSION_PREFIX}2"),
    ("gpl-1.0", "general", f"(?<!affero ){_GNU} {_VERSION_PREFIX}1"),
    ("gpl-3.0", "general", f"version 3 of the gnu general public {_LICENSE}"),
    ("gpl-2.0", "general", f"version 2 of the gnu general public {_LICENSE}"),
    ("agpl-3.0", "agpl agpl3 agplv3", f"agpl(?:v?| {_VERSION_PREFIX})3"),
    ("lgpl-3.0", "lgpl lgpl3 lgplv3", f"lgpl(?:v?| {_VERSION_PREFIX})3"),
    ("lgpl-2.1", "lgpl lgpl2 lgplv2", f"lgpl(?:v?| {_VERSION_PREFIX})2 1"),
    ("lgpl-2.0", "lgpl lgpl2 lgplv2", f"lgpl(?:v?| {_VERSION_PREFIX})2"),
    ("gpl-3.0", "gpl gpl3 gplv3", f"gpl(?:v?| {_VERSION_PREFIX})3"),
    ("gpl-2.0", "gpl gpl2 gplv2", f"gpl(?:v?| {_VERSION_PREFIX})2"),
    (
        "gfdl-1.3",
        "documentation gfdl",
        f"(?:free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 3",
    ),
    (
        "gfdl-1.2",
        "documentation gfdl",
        f"(?:free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.1",
        "documentation gfdl",
        f"(?:free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 1",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", "apache 2 0(?! [0-9])"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}2 0",
    ),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 1",
    ),
    (
        "epl-2.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}2 0",
    ),
    (
        "epl-1.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}1 0",
    ),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    (
        "eupl-1.2",
        "european eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 2",
    ),
    (
        "eupl-1.1",
        "european eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 1",
    ),
    (
        "cddl-1.1",
        "development cddl",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 1",
    ),
    (
        "cddl-1.0",
        "development cddl",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 0",
    ),
    (
        "bsd-2-clause",
        "bsd",
        f"bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd {_LICENSE}",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|revised|modified) bsd {_LICENSE}",
    ),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {_LICENSE}",
    ),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    ("0bsd", "bsd 0bsd", "0bsd|bsd zero clause|zero clause bsd"),
    (
        "mit-0",
        "mit",
        f"mit no attribution|mit 0 {_LICENSE}|spdx license identifier mit 0",
    ),
    ("mit", "spdx", "spdx license identifier mit"),
    ("isc", "spdx", "spdx license identifier isc"),
    ("zlib", "spdx", "spdx license identifier zlib"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("artistic-2.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    ("artistic-1.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}1 0"),
    ("ofl-1.1", "font ofl", f"(?:open font {_LICENSE}|ofl) {_VERSION_PREFIX}1 1"),
    (
        "afl-3.0",
        "academic afl",
        f"(?:academic free {_LICENSE}|afl) {_VERSION_PREFIX}3 0",
    ),
    (
        "osl-3.0",
        "software osl",
        f"(?:open software {_LICENSE}|osl) {_VERSION_PREFIX}3 0",
    ),
    (
        "ecl-2.0",
        "educational ecl",
        f"(?:educational community {_LICENSE}|ecl) {_VERSION_PREFIX}2 0",
    ),
    (
        "lppl-1.3",
        "latex lppl",
        f"(?:latex project public {_LICENSE}|lppl) (?:either )?{_VERSION_PREFIX}1 3[abc]?",
    ),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "ogl-uk-3.0",
        "government ogl",
        f"(?:open government {_LICENSE}|ogl(?: uk)?) {_VERSION_PREFIX}3 0",
    ),
    ("ogl-canada", "canada", f"open government {_LICENSE} canada"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {_LICENSE} agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:community data {_LICENSE} agreement|cdla) sharing",
    ),
    ("dl-de-by", "datenlizenz", "datenlizenz deutschland (?:– )?namensnennung"),
    ("dl-de-zero", "datenlizenz", "datenlizenz deutschland (?:– )?zero"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("polyform-shield", "polyform", "polyform shield"),
)

NAME_RULES = _build_tier(
    30,
    0.85,
    ("agpl", "affero", f"affero (?:general public {_LICENSE}|gpl)"),
    (
        "lgpl",
        "lesser library",
        f"(?:lesser|library) (?:gnu )?general public {_LICENSE}|lesser gpl",
    ),
    ("gpl", "gnu", f"gnu (?:(?:general )?public {_LICENSE}|gpl)"),
    ("gfdl", "gnu", f"gnu (?:free documentation {_LICENSE}|fdl)"),
    ("gfdl", "dokumentation", "gnu lizenz für freie dokumentation"),
    ("gpl", "publique", "licence publique générale"),
    ("gpl", "licencia", "licencia pública general"),
    ("mit", "mit", f"mit (?:x11 |expat |style )?{_LICENSE}d?"),
    ("mit", "mit", f"(?:{_LICENSE}|licencia|{_LICENSE}d under(?: the)?) mit"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("apache", "apache", f"apache (?:software )?(?:{_LICENSE}d?|lizenz)"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl", "common", f"common public {_LICENSE}"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("cddl", "development", f"common development and distribution {_LICENSE}"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("spl", "sun", f"sun public {_LICENSE}"),
    ("lpl", "lucent", f"lucent public {_LICENSE}"),
    ("qpl", "q", f"q public {_LICENSE}"),
    ("erlpl", "erlang", f"erlang public {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft (?:public|permissive) {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("upl", "permissive", f"universal permissive {_LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}|boost org license 1 0"),
    ("psf", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("artistic", "artistic", f"(?:perl|under the|terms of the) artistic {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("curl", "curl", f"curl {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("nasa", "nasa", "nasa open source agreement"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software (?:and document )?(?:notice and )?|document ){_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("cpol", "project", f"code project open {_LICENSE}"),
    ("mulan-psl", "mulan", f"mulan (?:permissive software {_LICENSE}|psl)"),
    ("blueoak", "oak", f"blue oak model {_LICENSE}"),
    ("cal", "autonomy", f"cryptographic autonomy {_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("sspl", "server", f"server side public {_LICENSE}"),
    ("busl", "business", f"business source {_LICENSE}"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("elastic", "elastic", f"elastic {_LICENSE}"),
    ("commons-clause", "clause", "commons clause"),
    ("unlicense", "unlicense", "the unlicense|unlicense org|identifier unlicense"),
    ("beerware", "beer beerware", f"beer ?ware {_LICENSE}"),
    ("ofl", "font", f"open font {_LICENSE}"),
    ("ufl", "ubuntu", f"ubuntu font {_LICENSE}"),
    ("ipa", "ipa", f"ipa font {_LICENSE}"),
    ("cern-ohl", "cern", f"cern (?:open hardware {_LICENSE}|ohl)"),
    ("solderpad", "solderpad", f"solderpad (?:hardware )?{_LICENSE}"),
    ("odbl", "database", f"open database {_LICENSE}"),
    ("odc-by", "attribution odc", f"open data commons attribution {_LICENSE}|odc by"),
    ("pddl", "dedication", f"public domain dedication and {_LICENSE}"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("opl-uk", "parliament", f"open parliament {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("nlod", "norwegian", f"norwegian {_LICENSE} for open government data"),
    ("opub", "publication", f"open publication {_LICENSE}"),
    ("open-game", "game gaming", f"open gam(?:e|ing) {_LICENSE}"),
    ("free-art", "art", f"free art {_LICENSE}|licence art libre"),
    (
        "openrail",
        "rail openrail responsible",
        f"open ?rail [msd]|responsible ai {_LICENSE}",
    ),
    ("cc0", "zero", "(?:creative commons|cc) zero"),
    (
        "cc-by",
        "commons",
        "creative commons (?:namensnennung|paternité|atribución|reconocimiento)",
    ),
    (
        "public-domain",
        "domain",
        "(?:is|are|placed|released|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "us-government-work",
        "government",
        "is a work of the (?:united states|u s) (?:federal )?government",
    ),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("eula", "agreement", f"end user {_LICENSE} agreement"),
    (
        "proprietary",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
)

# Generic phrases that identify a license family rather than a specific license.
FAMILY_RULES = _build_tier(
    20,
    0.7,
    ("cc-by", "cc", "cc by"),
    ("gpl", "general", "general public license"),
    ("reserved", "reserved", "all rights reserved"),
)

HINT_RULES = _build_tier(
    10,
    0.5,
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "droits", "tous droits r[ée]serv[ée]s"),
    (
        "reserved",
        "reservados",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("reserved", "reservados", "todos os direitos reservados"),
    ("reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("public-domain", "domain", "public domain"),
    ("public-domain", "gemeinfrei", "gemeinfrei"),
    ("public-domain", "domaine", "dans le domaine public"),
    ("public-domain", "dominio", "(?:de|en el) dominio público"),
    ("cc", "commons", "creative commons"),
    ("cc", "reserved", "some rights reserved"),
    ("cc0", "cc0", "cc0"),
    ("agpl", "agpl", "agpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("gpl", "gpl", "gpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("eupl", "eupl", "eupl"),
    ("cddl", "cddl", "cddl"),
    ("cecill", "cecill", "cecill"),
    ("odbl", "odbl", "odbl"),
    ("sspl", "sspl", "sspl"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("crown-copyright", "crown", "crown copyright"),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for {_NC} (?:use|purposes) only|not for commercial use",
    ),
    ("personal-use", "personal", "for personal use only"),
    (
        "research-only",
        "research academic",
        "for (?:research|academic) (?:use|purposes) only",
    ),
    (
        "no-redistribution",
        "redistribute redistribution",
        "do not redistribute|not for redistribution",
    ),
    (
        "no-ai-training",
        "train training",
        "not be used (?:to train|for training) (?:ai|artificial|machine learning)",
    ),
    (
        "no-ai-training",
        "mining",
        "text and data mining (?:rights )?(?:is |are )?(?:reserved|prohibited)",
    ),
    (
        "by-permission",
        "permission",
        "(?:reprinted|reproduced|republished) (?:with|by) (?:kind )?permission",
    ),
)

RULES = (
    NEGATION_RULES
    + CLAUSE_RULES
    + VARIANT_RULES
    + NAME_RULES
    + FAMILY_RULES
    + HINT_RULES
)
