"""Text templates for common licenses: titles, short notices and operative clauses.

A license can have several *wordings*, any of which identifies it. Blank lines split a wording into clauses, and a
file must contain all of them to match.
"""

UNKNOWN = "unknown"
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Words that negate a notice or distinguish between closely related licenses.
DISCRIMINATIVE_WORDS = (
    "not",
    "never",
    "lesser",
    "library",
    "affero",
    "nc",
    "nd",
    "sa",
    "noncommercial",
    "noderivatives",
    "sharealike",
)

# Standard text of the BSD license clauses.
_BSD_BASE = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:\n\n"
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer.\n\n"
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_ADVERTISING = "All advertising materials mentioning features or use of this software must display the following acknowledgement:"
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.",
    "The name of the author may not be used to endorse or promote products derived from this software without "
    "specific prior written permission.",
)


def _build_gnu_templates(
    title: str, version: str, date: str, *work_types: str
) -> tuple[str, ...]:
    grant = (
        f"is free software; you can redistribute it and/or modify it under the terms of the {title} as published by "
        f"the Free Software Foundation; either version {version} of the License, or (at your option) any later version."
    )
    notice = f"This work is licensed under the {title}, version {version}."
    return (
        notice,
        f"{title} Version {version}, {date}",
        *(f"This {work_type} {grant}" for work_type in work_types),
    )


def _build_gfdl_templates(version: str, date: str) -> tuple[str, ...]:
    grant = (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        f"Documentation License, Version {version} or any later version published by the Free Software Foundation;"
    )
    return *_build_gnu_templates("GNU Free Documentation License", version, date), grant


def _build_creative_commons_templates(code: str, title: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {code} 4.0.",
        f"This work is licensed under a Creative Commons {title} 4.0 International License.",
    )


# Standard wordings of each license, keyed by SPDX identifier.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License.", _BSD_BASE),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License.",
        *(f"{_BSD_BASE}\n\n{clause}" for clause in _BSD_ENDORSEMENT),
    ),
    "BSD-4-Clause": tuple(
        f"{_BSD_BASE}\n\n{_BSD_ADVERTISING}\n\n{clause}" for clause in _BSD_ENDORSEMENT
    ),
    "Zlib": (
        "Released under the zlib License.",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely, subject to the following restrictions:",
    ),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    "Artistic-1.0": (
        "The intent of this document is to state the conditions under which a Package may be copied, such that the "
        "Copyright Holder maintains some semblance of artistic control over the development of the package, while "
        "giving the users of the package the right to use and distribute the Package in a more-or-less customary "
        "fashion, plus the right to make reasonable modifications.",
    ),
    "MPL-1.1": (
        "Mozilla Public License Version 1.1",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not '
        "use this file except in compliance with the License.",
    ),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "GPL-1.0": _build_gnu_templates(
        "GNU General Public License", "1", "February 1989", "program"
    ),
    "GPL-2.0": _build_gnu_templates(
        "GNU General Public License", "2", "June 1991", "program", "library"
    ),
    "GPL-3.0": _build_gnu_templates(
        "GNU General Public License", "3", "29 June 2007", "program", "library"
    ),
    "LGPL-2.0": _build_gnu_templates(
        "GNU Library General Public License", "2", "June 1991", "library"
    ),
    "LGPL-2.1": _build_gnu_templates(
        "GNU Lesser General Public License",
        "2.1",
        "February 1999",
        "program",
        "library",
    ),
    "LGPL-3.0": _build_gnu_templates(
        "GNU Lesser General Public License", "3", "29 June 2007", "program", "library"
    ),
    "AGPL-3.0": _build_gnu_templates(
        "GNU Affero General Public License", "3", "19 November 2007", "program"
    ),
    "GFDL-1.2": _build_gfdl_templates("1.2", "November 2002"),
    "GFDL-1.3": _build_gfdl_templates("1.3", "3 November 2008"),
    "CC-BY-4.0": _build_creative_commons_templates("BY", "Attribution"),
    "CC-BY-SA-4.0": _build_creative_commons_templates(
        "BY-SA", "Attribution-ShareAlike"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-NC-4.0": _build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC0-1.0": (
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "CC0 1.0 Universal",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "LicenseRef-Proprietary": (
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
    ALL_RIGHTS_RESERVED: ("All rights reserved.",),
}
