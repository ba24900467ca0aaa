"""Templates for the notices and texts of common licenses, using their published wording."""

from logflow.llm.templates import Template


def _optional(text: str) -> str:
    return f" <<beginOptional>>{text}<<endOptional>> "


def _one_of(*alternatives: str) -> str:
    return f' <<var;name="wording";match="{"|".join(alternatives)}">> '


def _wildcard(name: str, min_words: int, max_words: int) -> str:
    return f' <<var;name="{name}";words="{min_words}-{max_words}">> '


_LICENSE = _one_of("license", "licence")
_VERSION_NUMBER = _one_of("1.0", "2.0", "2.5", "3.0", "4.0")
_WORK = _one_of("Software", "Materials")
# Curly quotes are non-ASCII, so they are tokenized as part of the adjacent word.
_AS_IS = _one_of("AS IS", "“AS IS”")

# The shortest phrases that unambiguously identify a license.
KEY_PHRASES = (
    Template("mit-phrase", "mit", "under the MIT License"),
    Template("apache-2-phrase", "apache-2", "Apache License, Version 2"),
    Template("cc-by-nc-phrase", "cc-by-nc", "CC BY-NC"),
)

_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of
{_wildcard("work", 2, 10)} to deal in the {_wildcard("work", 1, 2)} without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the {_wildcard("work", 1, 2)}, and to permit persons to whom the {_wildcard("work", 2, 3)} furnished
to do so, subject to the following conditions: The above copyright notice and this permission notice
{_optional("(including the next paragraph)")} shall be included in all copies or substantial
portions of the {_WORK}. THE {_one_of("SOFTWARE IS", "MATERIALS ARE")} PROVIDED {_AS_IS}, WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
{_one_of("NONINFRINGEMENT", "NON-INFRINGEMENT")}. IN NO EVENT SHALL {_wildcard("holder", 1, 12)} BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE {_WORK} OR THE USE OR OTHER DEALINGS IN
THE {_WORK}."""

_MIT_NOTICE = f"""{_one_of("Licensed", "Released", "Distributed")} under {_optional("the terms of")}
{_optional("the")} MIT {_LICENSE}"""

_ISC = f"""Permission to use, copy, modify, and{_optional("/or")} distribute this software for any
purpose with or without fee is hereby granted, provided that the above copyright notice and this
permission notice appear in all copies."""

_BSD_CLAUSES = f"""Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: {_wildcard("bullet", 0, 1)} Redistributions
of source code must retain the above copyright notice, this list of conditions and the following
disclaimer. {_wildcard("bullet", 0, 1)} Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_ENDORSEMENT = f"""{_wildcard("bullet", 0, 1)} Neither the name of {_wildcard("holder", 1, 12)} nor the
names of its contributors may be used to endorse or promote products derived from this software
without specific prior written permission."""

_BSD_DISCLAIMER = f"""THIS SOFTWARE IS PROVIDED BY {_wildcard("holder", 1, 12)} {_AS_IS} AND ANY
{_one_of("EXPRESS", "EXPRESSED")} OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
{_wildcard("holder", 1, 12)} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_APACHE = f"""Licensed {_optional("to" + _wildcard("holder", 1, 20))} under the Apache {_LICENSE},
{_optional("Version")} 2.0
{_optional('(the "License"); you may not use this file except in compliance with the License.')}"""


def _gnu_template(label: str, title: str, version: str) -> Template:
    publisher_clause = _optional(
        "as published by the Free Software Foundation" + _optional("either")
    )
    version_pattern = _one_of(f"version {version}", f"v{version}")
    return Template(
        label,
        label,
        f"GNU {title} Public {_LICENSE}{publisher_clause}{version_pattern}",
    )


def _creative_commons_template(code: str, title: str) -> Template:
    name_pattern = _one_of(code, f"Creative Commons {title}")
    return Template(
        code,
        code,
        _optional("Licensed under" + _optional("a")) + name_pattern + _VERSION_NUMBER,
    )


def _spdx_template(label: str, identifier: str) -> Template:
    return Template(
        f"{label}-identifier", label, f"SPDX-License-Identifier: {identifier}"
    )


TEMPLATES = (
    *KEY_PHRASES,
    Template("mit", "mit", _MIT),
    Template("mit-notice", "mit", _MIT_NOTICE),
    Template("isc", "isc", _ISC),
    Template("bsd-2", "bsd-2", f"{_BSD_CLAUSES} {_BSD_DISCLAIMER}"),
    Template("bsd-3", "bsd-3", f"{_BSD_CLAUSES} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    Template("apache-2", "apache-2", _APACHE),
    Template(
        "mpl-2",
        "mpl-2",
        f"Mozilla Public {_LICENSE}{_optional(_one_of('v', 'version'))} 2.0",
    ),
    Template(
        "unlicense",
        "unlicense",
        "free and unencumbered software released into the public domain",
    ),
    Template("cc0", "cc0", f"CC0 1.0 {_optional('Universal')}"),
    Template("all-rights-reserved", "all-rights-reserved", "All rights reserved"),
    _gnu_template("gpl-2", "General", "2"),
    _gnu_template("gpl-3", "General", "3"),
    _gnu_template("lgpl-2.1", "Lesser General", "2.1"),
    _gnu_template("lgpl-3", "Lesser General", "3"),
    _gnu_template("agpl-3", "Affero General", "3"),
    _creative_commons_template("cc-by", "Attribution"),
    _creative_commons_template("cc-by-sa", "Attribution-ShareAlike"),
    _creative_commons_template("cc-by-nd", "Attribution-NoDerivatives"),
    _creative_commons_template("cc-by-nc", "Attribution-NonCommercial"),
    _creative_commons_template("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    _creative_commons_template(
        "cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"
    ),
    _spdx_template("mit", "MIT"),
    _spdx_template("apache-2", "Apache-2.0"),
    _spdx_template("bsd-2", "BSD-2-Clause"),
    _spdx_template("bsd-3", "BSD-3-Clause"),
    _spdx_template("gpl-2", "GPL-2.0"),
    _spdx_template("gpl-3", "GPL-3.0"),
)
