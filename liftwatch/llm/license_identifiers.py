"""Regex patterns that distinguish licence and exception identifiers from free text after an SPDX tag."""

from __future__ import annotations

import re

# Lower-case SPDX licence identifiers and families whose version and variant suffixes are optional.
_LICENSES = """
    0bsd agpl apache beerware bsd cc-by cc-pddc cc0 cddl epl fsfap fsful fsfullr ftl gfdl gpl hpnd icu ijg imagemagick
    info-zip isc lgpl libpng libtiff miros mit mpl ms-pl ms-rl naist ncsa ngpl ntp openssl postgresql smlnj unicode-tou
    unlicense w3c wtfpl x11 xnet zlib
""".split()

# Licence families that require a version suffix.
_VERSIONED_LICENSES = """
    afl apsl artistic blueoak bsl busl bzip2 cal cdla-permissive cdla-sharing cecill cern-ohl cern-ohl-p cern-ohl-s
    cern-ohl-w cpal cpl cpol dl-de-by ecl efl elastic erlpl etalab eupl fsl hippocratic ipl lal liliq-p lpl lppl
    mulanpsl nasa nlod npl nposl o-uda odbl odc-by ofl ogl-canada ogl-uk oldap opl osl parity pddl php
    polyform-noncommercial polyform-small-business psf python qpl rpl rpsl sgi-b shl sspl tapr-ohl ucl unicode
    unicode-dfs upl vsl watcom xfree86 ypl zend zpl
""".split()

# Suffixes that distinguish licences within a family.
_VARIANTS = """
    acknowledgement advertising alv2 at attribution au clause clear cmu copyleft de exception fr freebsd igo invariants
    jp later lbnl mit modern nc nd netbsd nl no only or patent perl rfn sa sell uc uk us variant views
""".split()

# Prefixes of SPDX identifiers of the form "<name>-exception", followed by the exceptions that do not use that form.
_EXCEPTIONS = """
    389 asterisk autoconf bison bootloader classpath clisp cryptsetup-openssl digirule-foss ecos fawkes-runtime fltk
    fmt font freertos gcc gnat gnu-javamail gpl-3.0-linking gpl-3.0-linking-source gstreamer i2p-gpl-java
    kicad-libraries lgpl-3.0-linking libtool llvm lzma mif ocaml-lgpl-linking occt openjdk-assembly openvpn-openssl
    qt-gpl qt-lgpl qwt swift texinfo u-boot universal-foss wxwindows x11vnc-openssl
""".split()
_OTHER_EXCEPTIONS = "gpl-cc-1.0 linux-syscall-note llgpl shl-2.0 shl-2.1".split()


def _regex_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, words))})"


_VERSION = r"\d[\d.]*[a-z]?"
_CUSTOM_REF = r"(?:documentref-[a-z\d.-]+:)?{}ref-[a-z\d.-]+"
_FAMILY = rf"(?:{_regex_alternation(_LICENSES)}|{_regex_alternation(_VERSIONED_LICENSES)}(?=-\d))"

LICENSE_PATTERN = re.compile(
    rf"{_FAMILY}(?:-{_VERSION}|-{_regex_alternation(_VARIANTS)})*\+?|{_CUSTOM_REF.format('license')}"
)
EXCEPTION_PATTERN = re.compile(
    rf"{_regex_alternation(_EXCEPTIONS)}-exception(?:-{_VERSION})?|{_regex_alternation(_OTHER_EXCEPTIONS)}|{_CUSTOM_REF.format('addition')}"
)
