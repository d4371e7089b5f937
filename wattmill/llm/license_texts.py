"""Templates for common license texts and notices, in the syntax defined by the `markup` module.

Labels are lowercase SPDX identifiers; Creative Commons labels omit the version.
"""

from __future__ import annotations


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _one_of(*alternatives: str) -> str:
    return f'<<var;name="wording";match="{"|".join(alternatives)}">>'


_NAME = '<<var;name="name";match=".+">>'
_COPYRIGHT = _optional(f"Copyright {_NAME}")
_GRANTED = (
    _one_of(
        "licensed",
        "licenced",
        "released",
        "distributed",
        "published",
        "available",
        "provided",
    )
    + f" under {_optional('the terms of')} {_one_of('the', 'a', 'an', '')}"
)
_LICENSE = _one_of("License", "Licence")
_SOFTWARE = _one_of("Software", "Materials")


def _version_template(version: str) -> str:
    variants = dict.fromkeys([version, version.removesuffix(".0")])
    return _one_of(
        *[f"{prefix}{v}" for v in variants for prefix in ("version ", "v", "v ", "")]
    )


def _item_number(number: int) -> str:
    return _optional(str(number))


_MIT = f"""{_optional("MIT License")} {_COPYRIGHT}
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "{_SOFTWARE}"), to deal in the {_SOFTWARE} without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the {_SOFTWARE}, and to permit persons to whom
    the {_SOFTWARE} {_one_of("is", "are")} furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice
    {_optional("(including the next paragraph)")} shall be included in all copies or substantial
    portions of the {_SOFTWARE}.
    THE {_SOFTWARE} {_one_of("IS", "ARE")} PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS
    OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
    PARTICULAR PURPOSE AND {_one_of("NONINFRINGEMENT", "NON-INFRINGEMENT")}. IN NO EVENT SHALL
    {_NAME} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
    TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE {_SOFTWARE} OR THE USE OR
    OTHER DEALINGS IN THE {_SOFTWARE}."""

_ISC = f"""{_optional("ISC License")} {_COPYRIGHT}
    Permission to use, copy, modify, {_one_of("and", "and/or")} distribute this software for any
    purpose with or without fee is hereby granted, provided that the above copyright notice and
    this permission notice appear in all copies.
    THE SOFTWARE IS PROVIDED "AS IS" AND {_NAME} {_one_of("DISCLAIMS", "DISCLAIM")} ALL WARRANTIES
    WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.
    IN NO EVENT SHALL {_NAME} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES
    OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
    CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
    PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = f"""{_COPYRIGHT}
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    {_item_number(1)} Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    {_item_number(2)} Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_NO_ENDORSEMENT = f"""
    {_item_number(3)} Neither the name of {_NAME} nor the names of {_one_of("its", "the", "their")}
    contributors may be used to endorse or promote products derived from this software without
    specific prior written permission."""
_BSD_DISCLAIMER = f"""
    THIS SOFTWARE IS PROVIDED BY {_NAME} "AS IS" AND ANY {_one_of("EXPRESS", "EXPRESSED")} OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY
    AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {_NAME} BE LIABLE FOR
    ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT
    NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
    BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
    STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
    OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_UNLICENSE = """This is free and unencumbered software released into the public domain.
    Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either
    in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
    by any means."""

_APACHE_NOTICE = f"""{_GRANTED} Apache {_optional("Software")} {_optional(_LICENSE)}
    {_version_template("2.0")} {_optional(_LICENSE)} {_optional('(the "License")')}
    {_optional("you may not use this file except in compliance with the License")}"""

_MOZILLA_NOTICE = f"""This Source Code Form is subject to the terms of the Mozilla Public License,
    {_version_template("2.0")}"""

# Each GNU license's qualifier (the word before "General") and versions.
_GNU_LICENSES = {
    "gpl": ("", ("2.0", "3.0")),
    "lgpl": (_one_of("Lesser", "Library"), ("2.1", "3.0")),
    "agpl": ("Affero", ("3.0",)),
}
# Creative Commons license elements and their valid combinations.
_COMMONS_ELEMENTS = {
    "by": _one_of("BY", "Attribution"),
    "nc": _one_of("NC", "NonCommercial", "Non-Commercial"),
    "nd": _one_of("ND", "NoDerivatives", "NoDerivs", "No Derivatives"),
    "sa": _one_of("SA", "ShareAlike", "Share Alike"),
}
_COMMONS_LICENSES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")


def _gnu_notice(qualifier: str, version: str) -> str:
    return f"""under {_optional("the terms of")} the GNU {qualifier} General Public {_LICENSE}
        {_optional("as published by the Free Software Foundation")} {_optional("either")}
        {_version_template(version)} {_optional("of the License")}
        {_optional("or (at your option) any later version")}"""


def _commons_notice(elements: str) -> str:
    elements_template = " ".join(
        _COMMONS_ELEMENTS[element] for element in elements.split("-")
    )
    versions = _one_of("1.0", "2.0", "2.5", "3.0", "4.0", "License", "Licence")
    return (
        f"{_GRANTED} {_one_of('CC', 'Creative Commons')} {elements_template} {versions}"
    )


TEMPLATES = (
    ("mit", _MIT),
    ("mit", f"{_GRANTED} MIT {_LICENSE}"),
    ("isc", _ISC),
    ("isc", f"{_GRANTED} ISC {_LICENSE}"),
    ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER),
    ("unlicense", _UNLICENSE),
    ("apache-2.0", _APACHE_NOTICE),
    ("mpl-2.0", _MOZILLA_NOTICE),
    *[
        (f"{name}-{version}", _gnu_notice(qualifier, version))
        for name, (qualifier, versions) in _GNU_LICENSES.items()
        for version in versions
    ],
    *[(f"cc-{elements}", _commons_notice(elements)) for elements in _COMMONS_LICENSES],
    ("cc0-1.0", f"{_GRANTED} {_optional('Creative Commons')} CC0 {_optional('1.0')}"),
    ("all-rights-reserved", f"{_COPYRIGHT} All rights reserved."),
)
