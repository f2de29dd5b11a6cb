"""Templates that match the names, notices and grant clauses of common licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A pattern in ``token_automata`` markup and the label assigned to matching texts."""

    label: str
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _one_of(*alternatives: str) -> str:
    return f"<<var;match={'|'.join(alternatives)}>>"


def _version(version: str) -> str:
    variants = sorted({version, version.removesuffix(".0")})
    return _one_of(
        version, *(prefix + v for prefix in ("version ", "v ", "v") for v in variants)
    )


def _gnu_template(label: str, name: str, version: str) -> Template:
    publisher = _optional(
        "as published by the Free Software Foundation" + _optional("either")
    )
    markup = f"GNU {name} Public License {publisher} {_version(version)}"
    return Template(f"{label}-{version}", markup)


def _creative_commons_template(code: str, terms: str) -> Template:
    url = f"creativecommons.org/licenses/{code}"
    names = _one_of(f"CC {code}", f"Creative Commons {terms}", url)
    return Template(
        f"cc-{code}", names + _optional(_one_of("2.0", "2.5", "3.0", "4.0"))
    )


_NAME_WILDCARD = "<<var;words=12>>"
_LIST_MARKER = _optional(_one_of("1", "2", "3", "a", "b", "c"))

# License names only. A match means the text mentions the license, not necessarily that it applies.
MENTIONS = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Notices that specify the license version or terms.
NOTICES = (
    _gnu_template("gpl", "General", "2.0"),
    _gnu_template("gpl", "General", "3.0"),
    _gnu_template("lgpl", "Lesser General", "2.1"),
    _gnu_template("lgpl", "Lesser General", "3.0"),
    _gnu_template("agpl", "Affero General", "3.0"),
    Template("apache-2.0", f"Apache {_optional('Software')} License {_version('2.0')}"),
    Template("mpl-2.0", f"Mozilla Public License {_version('2.0')}"),
    _creative_commons_template("by-sa", "Attribution-ShareAlike"),
    _creative_commons_template("by-nd", "Attribution-NoDerivatives"),
    _creative_commons_template("by-nc", "Attribution-NonCommercial"),
    _creative_commons_template("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    _creative_commons_template("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
    Template("cc0-1.0", f"CC0 1.0 {_optional('Universal')}"),
    Template("all-rights-reserved", "All rights reserved"),
)

# Grant clauses of licenses that are usually copied in full, often without the license name.
GRANTS = (
    Template(
        "mit-grant",
        f"""Permission is hereby granted, free of charge, to any person obtaining a copy of
        {_NAME_WILDCARD} (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
        sell copies of the Software, and to permit persons to whom the Software is furnished to do
        so, subject to the following conditions: The above copyright notice and this permission
        notice {_optional("(including the next paragraph)")} shall be included in all copies or
        substantial portions of the Software.""",
    ),
    Template(
        "isc-grant",
        f"""Permission to use, copy, modify, and{_optional("/or")} distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and
        this permission notice appear in all copies.""",
    ),
    Template(
        "bsd-grant",
        f"""Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: {_LIST_MARKER} Redistributions of source
        code must retain the above copyright notice, this list of conditions and the following
        disclaimer. {_LIST_MARKER} Redistributions in binary form must reproduce the above copyright
        notice, this list of conditions and the following disclaimer in the documentation and/or
        other materials provided with the distribution. <<beginOptional>>{_LIST_MARKER} Neither the name
        of {_NAME_WILDCARD} nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission.<<endOptional>>""",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = MENTIONS + NOTICES + GRANTS
