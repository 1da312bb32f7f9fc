"""Templates for detecting common licenses, written in the markup defined by ``templates``."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A labeled pattern matching a fixed ``phrase``, a ``notice`` or the license ``text``."""

    label: str
    kind: str
    markup: str


PHRASE, NOTICE, TEXT = "phrase", "notice", "text"

_LICENSE = "(license|licence)"
_UNDER = "(licensed|licenced|released|distributed|available|published) under [the terms of] [the|a]"
_CC = "(cc by|creative commons attribution)"
_CC_VERSION = "(1.0|2.0|2.5|3.0|4.0)"

# Opening grant clauses from the license texts and standard headers.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of
    {work:12} to deal in the (Software|Materials) without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies"""
_ISC_GRANT = """Permission to use, copy, modify, and [or] distribute this software for any purpose
    with or without fee is hereby granted, provided that the above copyright notice"""
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: [{bullet:1}]
    Redistributions of source code must retain the [above] copyright notice, this list of conditions
    and the following disclaimer. [{bullet:1}] Redistributions in binary form must reproduce the
    [above] copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = """[{bullet:1}] Neither the name of {holder:12} nor the names of its contributors
    may be used to endorse or promote products derived from this software"""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 [the "License"]; you may not use
    {work:6} except in compliance with the License"""
_UNLICENSE = "This is free and unencumbered software released into the public domain"


def _gnu_notice(family: str, acronym: str, version: int) -> str:
    """Build the notice markup for a specific version of a GNU license."""
    name = f"GNU ({family} General Public {_LICENSE}|{acronym})"
    publisher = "[as published by the Free Software Foundation] [either]"
    return f"{name} {publisher} (version {version}|v{version}) | {acronym}v{version}"


def _spdx_tag(identifier: str) -> str:
    return f"SPDX-License-Identifier: {identifier}"


LICENSES = (
    Template("mit", PHRASE, "under the mit license"),
    Template("mit", NOTICE, f"{_UNDER} MIT {_LICENSE} | {_spdx_tag('MIT')}"),
    Template("mit", TEXT, _MIT_GRANT),
    Template("apache-2", PHRASE, "apache license version 2"),
    Template(
        "apache-2",
        NOTICE,
        f"{_UNDER} Apache [Software] [{_LICENSE}] [version|v] (2|v2) [0]",
    ),
    Template("apache-2", NOTICE, _spdx_tag("Apache-2.0")),
    Template("apache-2", TEXT, _APACHE_HEADER),
    Template(
        "bsd-2-clause",
        NOTICE,
        f"BSD 2-Clause | 2-Clause BSD | Simplified BSD {_LICENSE}",
    ),
    Template("bsd-2-clause", TEXT, f"{_BSD_CONDITIONS} This software is provided"),
    Template(
        "bsd-3-clause", NOTICE, f"BSD 3-Clause | 3-Clause BSD | New BSD {_LICENSE}"
    ),
    Template("bsd-3-clause", TEXT, f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}"),
    Template("isc", NOTICE, f"{_UNDER} ISC {_LICENSE} | {_spdx_tag('ISC')}"),
    Template("isc", TEXT, _ISC_GRANT),
    Template("gpl-2", NOTICE, f"{_gnu_notice('', 'GPL', 2)} | {_spdx_tag('GPL-2.0')}"),
    Template("gpl-3", NOTICE, f"{_gnu_notice('', 'GPL', 3)} | {_spdx_tag('GPL-3.0')}"),
    Template(
        "lgpl-2",
        NOTICE,
        f"{_gnu_notice('(Lesser|Library)', 'LGPL', 2)} | {_spdx_tag('LGPL-2')}",
    ),
    Template(
        "lgpl-3",
        NOTICE,
        f"{_gnu_notice('Lesser', 'LGPL', 3)} | {_spdx_tag('LGPL-3.0')}",
    ),
    Template(
        "agpl-3",
        NOTICE,
        f"{_gnu_notice('Affero', 'AGPL', 3)} | {_spdx_tag('AGPL-3.0')}",
    ),
    Template(
        "mpl-2",
        NOTICE,
        f"Mozilla Public {_LICENSE} [version|v] 2.0 | {_spdx_tag('MPL-2.0')}",
    ),
    Template("cc-by", NOTICE, f"{_CC} ({_CC_VERSION}|{_LICENSE})"),
    Template("cc-by-sa", NOTICE, f"{_CC} (SA|ShareAlike|Share Alike)"),
    Template("cc-by-nd", NOTICE, f"{_CC} (ND|NoDerivatives|NoDerivs|No Derivatives)"),
    Template("cc-by-nc", PHRASE, "cc by nc"),
    Template(
        "cc-by-nc", NOTICE, f"{_CC} (NC|NonCommercial|Non Commercial) [{_CC_VERSION}]"
    ),
    Template("cc0", NOTICE, f"CC0 1.0 | {_UNDER} CC0 | Creative Commons Zero"),
    Template("unlicense", TEXT, _UNLICENSE),
    Template(
        "all-rights-reserved", NOTICE, "[Copyright {holder:12}] All rights reserved"
    ),
)
