"""Detection rules for licences and rights statements, in order of precedence.

Each rule is a ``(label, keywords, regex)`` tuple, where every match contains at least one keyword as a whole word.
Patterns match whole words only and run on normalized text: lower-cased words separated by single spaces, so
``Apache-2.0`` becomes ``apache 2 0``. Labels follow SPDX identifiers where available. A rule labelled None reports no
licence and only suppresses overlapping lower-priority matches.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


LICENSE = "licen[cs]e"
VERSION = "(?:version |ver |v ?)?"
GPL = f"general public {LICENSE}(?: gpl)?"
BY_FSF = "(?: as published by the free software foundation)?(?: either)?"
OR_LATER = f"(?:of the {LICENSE} )?or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
CC = "(?:creative commons|creativecommons org licenses|cc)"
CC_KEYWORDS = "commons creativecommons cc"
CC_BY = f"{CC} (?:attribution|by)"
NC = "(?:non ?commercial|nc)"
SA = "(?:share ?alike|sa)"
ND = "(?:no ?deriv(?:s|atives|ative works)|nd)"
NOT = "(?:not|no longer|never)"
GRANT_VERBS = "(?:licen[cs]ed|released|distributed|available|covered)"

# Statements that negate a licence or mention one without applying it.
NEGATION_RULES = (
    (
        None,
        "under",
        rf"{NOT} {GRANT_VERBS} under (?:\S+ ){{0,6}}?(?:{LICENSE}|[al]?gpl\S*)(?: {VERSION}\d(?: \d)?)?",
    ),
    (
        None,
        "under",
        rf"{NOT} {GRANT_VERBS} under (?:an? |the )?{CC_BY}(?: {NC})?(?: {SA}| {ND})?(?: \d \d)?",
    ),
    (
        None,
        "compatible incompatible",
        rf"(?:in)?compatible with (?:\S+ ){{0,5}}?(?:{LICENSE}|[al]?gpl\S*)",
    ),
    (None, "compatible incompatible", "[al]?gpl(?:v[23])? (?:in)?compatible"),
    (None, "domain", f"{NOT} (?:yet )?in the public domain"),
)

# Distinctive phrases from the licence texts, which identify a full copy even without its title.
LICENSE_TEXT_RULES = (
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
        "fee",
        "with or without fee is hereby granted provided that the above copyright notice",
    ),
    (
        "0bsd",
        "fee",
        "with or without fee is hereby granted the software is provided as is",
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
        "bsd-3-clause-clear",
        "patent",
        f"no express or implied {LICENSE}s to any party s patent rights are granted",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-2.0",
        "conspicuously",
        "conspicuously marked or otherwise designated in writing by the copyright owner",
    ),
    (
        "apache-1.1",
        "apache",
        "the names apache and apache software foundation must not be used",
    ),
    (
        "gpl-3.0",
        "copyleft",
        f"the gnu general public {LICENSE} is a free copyleft {LICENSE} for software",
    ),
    ("gpl-3.0", "2007", f"gnu general public {LICENSE} version 3 29 june 2007"),
    ("gpl-2.0", "1991", f"gnu general public {LICENSE} version 2 june 1991"),
    ("gpl-1.0", "1989", f"gnu general public {LICENSE} version 1 february 1989"),
    (
        "agpl-3.0",
        "affero",
        f"gnu affero general public {LICENSE} version 3 19 november 2007",
    ),
    (
        "agpl-3.0",
        "cooperation",
        "ensure cooperation with the community in the case of network server software",
    ),
    (
        "lgpl-3.0",
        "lesser",
        f"gnu lesser general public {LICENSE} version 3 29 june 2007",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"gnu lesser general public {LICENSE} version 2 1 february 1999",
    ),
    ("lgpl-2.0", "1991", f"gnu library general public {LICENSE} version 2 june 1991"),
    (
        "gfdl",
        "textbook",
        "to make a manual textbook or other (?:functional and useful|written) document free",
    ),
    (
        "gfdl",
        "invariant",
        "with no invariant sections no front cover texts and no back cover texts",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "epl",
        "eclipse",
        "the accompanying program is provided under the terms of this(?= eclipse )",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    (
        "cc0-1.0",
        "affirmer",
        "affirmer hereby overtly fully permanently irrevocably and unconditionally waives",
    ),
    (
        "cc",
        "ccpl",
        f"is provided under the terms of this creative commons public {LICENSE} ccpl",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("libpng", "png", "the png reference library is supplied as is"),
    (
        "bsl-1.0",
        "organization",
        "free of charge to any person or organization obtaining a copy of the software",
    ),
    ("ofl-1.1", "font", "to any person obtaining a copy of the font software"),
    (
        "artistic-1.0",
        "semblance",
        "maintains some semblance of artistic control over the development",
    ),
    (
        "artistic-2.0",
        "establishes",
        "establishes the terms under which a given free software package may be copied",
    ),
    ("psf-2.0", "psf", "agreement is between the python software foundation psf"),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy me a beer in return",
    ),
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
        "hpnd",
        "supporting",
        "both that copyright notice and this permission notice appear in supporting documentation",
    ),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    ("php-3.01", "php", "the name php must not be used to endorse or promote products"),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument is retained",
    ),
    (
        "tcl",
        "authors",
        f"authors hereby grant permission to use copy modify distribute and {LICENSE} this software",
    ),
)

# "Or later" version grants, and exceptions that modify a licence's terms.
VARIANT_RULES = (
    (
        "agpl-3.0-or-later",
        "affero",
        f"(?:gnu )?affero {GPL}{BY_FSF} {VERSION}3 {OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "lesser",
        f"(?:gnu )?lesser {GPL}{BY_FSF} {VERSION}3 {OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        "lesser",
        f"(?:gnu )?lesser {GPL}{BY_FSF} {VERSION}2 1 {OR_LATER}",
    ),
    (
        "lgpl-2.0-or-later",
        "library",
        f"(?:gnu )?library {GPL}{BY_FSF} {VERSION}2 {OR_LATER}",
    ),
    ("gpl-3.0-or-later", "general", f"(?:gnu )?{GPL}{BY_FSF} {VERSION}3 {OR_LATER}"),
    ("gpl-2.0-or-later", "general", f"(?:gnu )?{GPL}{BY_FSF} {VERSION}2 {OR_LATER}"),
    ("agpl-3.0-or-later", "agpl agplv3", f"agpl(?:v| {VERSION})3(?: 0)? {OR_LATER}"),
    ("lgpl-3.0-or-later", "lgpl lgplv3", f"lgpl(?:v| {VERSION})3(?: 0)? {OR_LATER}"),
    ("lgpl-2.1-or-later", "lgpl lgplv2", f"lgpl(?:v| {VERSION})2 1 {OR_LATER}"),
    ("gpl-3.0-or-later", "gpl gplv3", f"gpl(?:v| {VERSION})3(?: 0)? {OR_LATER}"),
    ("gpl-2.0-or-later", "gpl gplv2", f"gpl(?:v| {VERSION})2(?: 0)? {OR_LATER}"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc (?:runtime library )?exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    ("linux-syscall-note", "syscall", "linux syscall note"),
    (
        "commons-clause",
        "commons",
        f"commons clause(?: {LICENSE} condition| restriction)?",
    ),
)

# Licence names, identifiers or URLs that include a version.
VERSION_RULES = (
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?(?:{LICENSE} )?{VERSION}2 0|apache {LICENSE} {VERSION}2",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{LICENSE} {VERSION}1 1"),
    ("apache-1.0", "apache", f"apache (?:software )?{LICENSE} {VERSION}1 0"),
    ("agpl-3.0", "affero", f"(?:gnu )?affero {GPL}{BY_FSF} {VERSION}3(?: 0)?"),
    ("agpl-3.0", "agpl agplv3", f"agpl(?:v| {VERSION})3(?: 0)?"),
    ("agpl-1.0", "affero agpl", f"(?:affero {GPL}|agpl) {VERSION}1(?: 0)?"),
    ("lgpl-3.0", "lesser", f"(?:gnu )?lesser {GPL}{BY_FSF} {VERSION}3(?: 0)?"),
    ("lgpl-3.0", "lgpl lgplv3", f"lgpl(?:v| {VERSION})3(?: 0)?"),
    ("lgpl-2.1", "lesser", f"(?:gnu )?lesser {GPL}{BY_FSF} {VERSION}2 1"),
    ("lgpl-2.1", "lgpl lgplv2", f"lgpl(?:v| {VERSION})2 1"),
    (
        "lgpl-2.0",
        "library lesser",
        f"(?:gnu )?(?:library|lesser) {GPL}{BY_FSF} {VERSION}2(?: 0)?",
    ),
    ("lgpl-2.0", "lgpl lgplv2", f"lgpl(?:v| {VERSION})2(?: 0)?"),
    (
        "gpl-3.0",
        "general",
        f"(?:gnu )?{GPL}{BY_FSF} {VERSION}3(?: 0)?|version 3 of the (?:gnu )?{GPL}",
    ),
    ("gpl-3.0", "gpl gplv3 gpl3", f"gpl(?:v?| {VERSION})3(?: 0)?"),
    (
        "gpl-2.0",
        "general",
        f"(?:gnu )?{GPL}{BY_FSF} {VERSION}2(?: 0)?|version 2 of the (?:gnu )?{GPL}",
    ),
    ("gpl-2.0", "gpl gplv2 gpl2", f"gpl(?:v?| {VERSION})2(?: 0)?"),
    ("gpl-1.0", "general gpl", f"(?:gnu )?(?:{GPL}|gpl) {VERSION}1(?: 0)?"),
    (
        "gfdl-1.3",
        "documentation gfdl",
        f"(?:free documentation {LICENSE}|gfdl) {VERSION}1 3",
    ),
    (
        "gfdl-1.2",
        "documentation gfdl",
        f"(?:free documentation {LICENSE}|gfdl) {VERSION}1 2",
    ),
    (
        "gfdl-1.1",
        "documentation gfdl",
        f"(?:free documentation {LICENSE}|gfdl) {VERSION}1 1",
    ),
    (
        "mit",
        "mit",
        f"(?:spdx license identifier|opensource org licenses?) mit|{LICENSE}d under (?:the )?mit(?! no| 0)",
    ),
    (
        "mit-0",
        "mit",
        f"mit no attribution|spdx license identifier mit 0|mit 0 {LICENSE}",
    ),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd"),
    ("bsd-2-clause", "freebsd", f"freebsd {LICENSE}"),
    ("bsd-2-clause-patent", "bsd", "bsd (?:2 clause )?(?:plus )?patent"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(?:new|revised|modified) bsd {LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|(?:original|old) bsd {LICENSE}",
    ),
    ("0bsd", "0bsd bsd", "0bsd|bsd zero clause|zero clause bsd"),
    ("mpl-2.0", "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl) {VERSION}2(?: 0)?"),
    ("mpl-1.1", "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl) {VERSION}1 1"),
    ("mpl-1.0", "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl) {VERSION}1 0"),
    ("epl-2.0", "eclipse epl", f"(?:eclipse public {LICENSE}|epl) {VERSION}2 ?0"),
    ("epl-1.0", "eclipse epl", f"(?:eclipse public {LICENSE}|epl) {VERSION}1 ?0"),
    (
        "cddl-1.1",
        "development cddl",
        f"(?:common development and distribution {LICENSE}|cddl) {VERSION}1 1",
    ),
    (
        "cddl-1.0",
        "development cddl",
        f"(?:common development and distribution {LICENSE}|cddl) {VERSION}1 0",
    ),
    (
        "eupl-1.2",
        "european eupl",
        f"(?:european union public {LICENSE}|eupl) {VERSION}1 2",
    ),
    (
        "eupl-1.1",
        "european eupl",
        f"(?:european union public {LICENSE}|eupl) {VERSION}1 1",
    ),
    ("artistic-2.0", "artistic", f"artistic (?:{LICENSE} )?{VERSION}2 0"),
    ("artistic-1.0", "artistic", f"artistic (?:{LICENSE} )?{VERSION}1 0"),
    ("afl-3.0", "academic afl", f"(?:academic free {LICENSE}|afl) {VERSION}3 0"),
    ("afl-2.1", "academic afl", f"(?:academic free {LICENSE}|afl) {VERSION}2 1"),
    ("osl-3.0", "software osl", f"(?:open software {LICENSE}|osl) {VERSION}3 0"),
    (
        "ecl-2.0",
        "educational ecl",
        f"(?:educational community {LICENSE}|ecl) {VERSION}2 0",
    ),
    (
        "bsl-1.0",
        "boost bsl",
        f"(?:boost software {LICENSE}|bsl) {VERSION}1 0|boost org license 1 0",
    ),
    ("busl-1.1", "business busl", f"(?:business source {LICENSE}|busl) {VERSION}1 1"),
    ("elastic-2.0", "elastic elv2", f"elastic {LICENSE} {VERSION}2(?: 0)?|elv2"),
    ("ofl-1.1", "font ofl", f"(?:open font {LICENSE}|ofl) {VERSION}1 1"),
    (
        "lppl-1.3",
        "latex lppl",
        f"(?:latex project public {LICENSE}|lppl) (?:either )?{VERSION}1 3[abc]?",
    ),
    ("cecill-2.1", "cecill", f"cecill (?:{LICENSE} )?{VERSION}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("zpl-2.1", "zope zpl", f"(?:zope public {LICENSE}|zpl) {VERSION}2 1"),
    (
        "php-3.01",
        "php",
        f"php {LICENSE} {VERSION}3 01|version 3 01 of the php {LICENSE}",
    ),
    ("apsl-2.0", "apple apsl", f"(?:apple public source {LICENSE}|apsl) {VERSION}2 0"),
    (
        "mulanpsl-2.0",
        "mulan mulanpsl",
        f"mulan(?: permissive software {LICENSE}| ?psl) {VERSION}2(?: 0)?",
    ),
    (
        "cdla-permissive",
        "cdla community",
        f"(?:cdla|community data {LICENSE} agreement) permissive",
    ),
    (
        "cdla-sharing",
        "cdla community",
        f"(?:cdla|community data {LICENSE} agreement) sharing",
    ),
    (
        "ogl-uk-3.0",
        "government ogl",
        f"(?:open government licence|ogl(?: uk)?) {VERSION}3(?: 0)?",
    ),
    ("ogl-canada", "canada", "open government licence canada"),
    (
        "dl-de-by-2.0",
        "datenlizenz dl",
        f"(?:datenlizenz deutschland namensnennung|dl de by) {VERSION}2 0",
    ),
    (
        "dl-de-zero-2.0",
        "datenlizenz dl",
        f"(?:datenlizenz deutschland|dl de) zero {VERSION}2 0",
    ),
    ("cc0-1.0", "cc0", "cc0 1 0(?: universal)?(?: public domain dedication)?"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    (
        "cc-pdm-1.0",
        "creativecommons mark",
        "creativecommons org publicdomain mark 1 0|public domain mark(?: 1 0)?",
    ),
    ("cc-by-4.0", CC_KEYWORDS, f"{CC_BY} (?:{LICENSE} )?{VERSION}4 0"),
    ("cc-by-3.0", CC_KEYWORDS, f"{CC_BY} (?:{LICENSE} )?{VERSION}3 0"),
    ("cc-by-2.5", CC_KEYWORDS, f"{CC_BY} (?:{LICENSE} )?{VERSION}2 5"),
    ("cc-by-2.0", CC_KEYWORDS, f"{CC_BY} (?:{LICENSE} )?{VERSION}2 0"),
    ("cc-by-sa-4.0", CC_KEYWORDS, f"{CC_BY} {SA} (?:{LICENSE} )?{VERSION}4 0"),
    ("cc-by-sa-3.0", CC_KEYWORDS, f"{CC_BY} {SA} (?:{LICENSE} )?{VERSION}3 0"),
    ("cc-by-sa-2.5", CC_KEYWORDS, f"{CC_BY} {SA} (?:{LICENSE} )?{VERSION}2 5"),
    ("cc-by-sa-2.0", CC_KEYWORDS, f"{CC_BY} {SA} (?:{LICENSE} )?{VERSION}2 0"),
    ("cc-by-nd-4.0", CC_KEYWORDS, f"{CC_BY} {ND} (?:{LICENSE} )?{VERSION}4 0"),
    ("cc-by-nd-3.0", CC_KEYWORDS, f"{CC_BY} {ND} (?:{LICENSE} )?{VERSION}3 0"),
    ("cc-by-nc-4.0", CC_KEYWORDS, f"{CC_BY} {NC} (?:{LICENSE} )?{VERSION}4 0"),
    ("cc-by-nc-3.0", CC_KEYWORDS, f"{CC_BY} {NC} (?:{LICENSE} )?{VERSION}3 0"),
    ("cc-by-nc-2.0", CC_KEYWORDS, f"{CC_BY} {NC} (?:{LICENSE} )?{VERSION}2 0"),
    ("cc-by-nc-sa-4.0", CC_KEYWORDS, f"{CC_BY} {NC} {SA} (?:{LICENSE} )?{VERSION}4 0"),
    ("cc-by-nc-sa-3.0", CC_KEYWORDS, f"{CC_BY} {NC} {SA} (?:{LICENSE} )?{VERSION}3 0"),
    ("cc-by-nc-sa-2.0", CC_KEYWORDS, f"{CC_BY} {NC} {SA} (?:{LICENSE} )?{VERSION}2 0"),
    ("cc-by-nc-nd-4.0", CC_KEYWORDS, f"{CC_BY} {NC} {ND} (?:{LICENSE} )?{VERSION}4 0"),
    ("cc-by-nc-nd-3.0", CC_KEYWORDS, f"{CC_BY} {NC} {ND} (?:{LICENSE} )?{VERSION}3 0"),
    ("cc-by-nc-nd-2.0", CC_KEYWORDS, f"{CC_BY} {NC} {ND} (?:{LICENSE} )?{VERSION}2 0"),
)

# Licence names without a version.
NAME_RULES = (
    ("mit", "mit", "mit license"),
    ("apache", "apache", "apache license"),
    ("gpl", "general", "general public license"),
    (
        "mit",
        "mit expat",
        f"mit (?:licence|{LICENSE}d|style {LICENSE})|expat {LICENSE}|licen(?:[cs]e|cia) mit",
    ),
    (
        "apache",
        "apache",
        f"apache (?:licence|{LICENSE}d|software {LICENSE}|lizenz)|licen(?:ce|cia) apache",
    ),
    ("gpl", "gpl general", "(?:gnu )?(?:gpl|general public licence)"),
    ("gpl", "publique", "licence publique générale(?: gnu)?"),
    ("gpl", "licencia", "licencia pública general(?: de gnu)?"),
    ("agpl", "affero agpl", f"(?:gnu )?(?:affero (?:{GPL}|gpl)|agpl)"),
    (
        "lgpl",
        "lesser library lgpl",
        f"(?:gnu )?(?:(?:lesser|library) (?:{GPL}|gpl)|lgpl)",
    ),
    (
        "gfdl",
        "documentation gfdl fdl",
        f"(?:gnu )?free documentation {LICENSE}|gfdl|gnu fdl",
    ),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE}d?"),
    ("isc", "isc", f"isc {LICENSE}d?|{LICENSE} (?:identifier )?isc"),
    ("x11", "x11", f"(?:mit )?x11 {LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}|{LICENSE} identifier zlib"),
    ("unlicense", "unlicense", "the unlicense|unlicense org|identifier unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware beer", f"beer ?ware {LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}"),
    ("npl", "netscape", f"netscape public {LICENSE}"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {LICENSE}"),
    ("cpl-1.0", "common", f"common public {LICENSE}"),
    ("cpal-1.0", "attribution", f"common public attribution {LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm public {LICENSE}"),
    (
        "cddl",
        "development cddl",
        f"common development and distribution {LICENSE}|cddl {LICENSE}",
    ),
    ("spl-1.0", "sun", f"sun public {LICENSE}"),
    ("sissl", "sun", f"sun industry standards source {LICENSE}"),
    ("eupl", "european eupl", f"european union public {LICENSE}|eupl"),
    ("cecill", "cecill", f"cecill {LICENSE}|licence cecill"),
    ("artistic", "artistic", f"artistic {LICENSE}"),
    ("artistic", "perl", "under the same terms as perl itself"),
    ("afl", "academic", f"academic free {LICENSE}"),
    ("osl", "software", f"open software {LICENSE}"),
    ("ms-pl", "microsoft ms", f"microsoft public {LICENSE}|ms pl {LICENSE}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {LICENSE}"),
    ("upl-1.0", "permissive", f"universal permissive {LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {LICENSE}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("psf-2.0", "python psf", f"(?:python software foundation|psf) {LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {LICENSE}"),
    ("oldap", "openldap", f"openldap public {LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{LICENSE}|under the same terms as ruby"),
    ("vim", "vim", f"vim {LICENSE}"),
    ("qpl-1.0", "q", f"q public {LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software (?:and document )?(?:notice and )?|document ){LICENSE}",
    ),
    ("blueoak-1.0.0", "oak", f"blue oak model {LICENSE}"),
    ("lppl", "latex", f"latex project public {LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {LICENSE}"),
    ("ubuntu-font-1.0", "ubuntu", f"ubuntu font {LICENSE}"),
    ("odbl-1.0", "database odbl", f"open database {LICENSE}|odbl"),
    ("odc-by-1.0", "odc commons", f"open data commons attribution {LICENSE}|odc by"),
    ("pddl-1.0", "dedication", f"public domain dedication (?:and )?{LICENSE}"),
    ("ogl", "government", f"open government {LICENSE}"),
    ("etalab", "ouverte etalab", f"licence ouverte|etalab (?:open )?{LICENSE}"),
    ("opl", "publication", f"open publication {LICENSE}"),
    ("lal", "art", f"free art {LICENSE}|licence art libre"),
    ("sspl-1.0", "server sspl", f"server side public {LICENSE}|sspl"),
    ("busl", "business", f"business source {LICENSE}"),
    ("fsl", "functional", f"functional source {LICENSE}"),
    ("polyform-noncommercial", "polyform", "polyform noncommercial"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    ("openrail", "openrail rail responsible", f"open ?rail m|responsible ai {LICENSE}"),
    ("cc0-1.0", "cc0 zero", f"cc0|{CC} zero"),
    (
        "cc-by",
        CC_KEYWORDS,
        f"creative commons attribution|{CC_BY} {LICENSE}d?|under (?:an? |the )?cc by(?! nc| sa| nd)",
    ),
    ("cc-by-sa", CC_KEYWORDS, f"{CC_BY} {SA}"),
    ("cc-by-nd", CC_KEYWORDS, f"{CC_BY} {ND}"),
    ("cc-by-nc", CC_KEYWORDS, f"{CC_BY} {NC}"),
    ("cc-by-nc-sa", CC_KEYWORDS, f"{CC_BY} {NC} {SA}"),
    ("cc-by-nc-nd", CC_KEYWORDS, f"{CC_BY} {NC} {ND}"),
    (
        "cc-by",
        "commons",
        "creative commons (?:namensnennung|atribución|reconocimiento|paternité)",
    ),
    (
        "cc",
        "commons",
        f"creative commons (?:{LICENSE}d?|lizenz)|licen(?:ce|cia) creative commons",
    ),
)

# Rights statements that do not name a licence.
STATEMENT_RULES = (
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[éÉe]serv[éÉe]s"),
    (
        "all-rights-reserved",
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "proprietary (?:and )?confidential|confidential (?:and )?proprietary",
    ),
    ("proprietary", "unpublished", "unpublished proprietary source code"),
    ("proprietary", "agreement eula", f"end user {LICENSE} agreement|this eula"),
    ("no-redistribution", "reproduced", r"no part of this \S+ may be reproduced"),
    (
        "no-redistribution",
        "prohibited",
        r"unauthori[sz]ed (?:copying|reproduction) (?:\S+ ){0,10}?prohibited",
    ),
    ("no-redistribution", "redistributed", r"may not be (?:\S+ ){0,5}?redistributed"),
    (
        "non-commercial",
        "commercial noncommercial",
        "for (?:personal )?non ?commercial (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "(?:not for|may not be used for) commercial (?:use|purposes)",
    ),
    (
        "research-only",
        "research academic",
        "for (?:research|academic) (?:use|purposes) only",
    ),
    (
        "no-ai-training",
        "train training",
        "may not be used (?:to train|for training) (?:ai|machine learning)",
    ),
    (
        "no-ai-training",
        "mining",
        "text and data mining (?:rights )?(?:is prohibited|are reserved)",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|is) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "copyright",
        "no known copyright restrictions|not subject to copyright protection",
    ),
    ("crown-copyright", "crown", "crown copyright"),
)

_CONFIDENCES = (
    (STATEMENT_RULES, 0.5),
    (NAME_RULES, 0.7),
    (VERSION_RULES, 0.9),
    (VARIANT_RULES, 0.95),
    (LICENSE_TEXT_RULES, 0.99),
    (NEGATION_RULES, 0.0),
)

RULES = tuple(
    LicenseRule(label, tuple(keywords.split()), pattern, priority, confidence)
    for priority, (rule_group, confidence) in enumerate(_CONFIDENCES)
    for label, keywords, pattern in rule_group
)
