"""Text templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text pattern. Phrases in {braces} are mandatory; other words raise the score."""

    label: str
    wording: str


# Short phrases that explicitly name a license.
BASE_PHRASES = (
    LicenseTemplate("mit", "{under the MIT License}"),
    LicenseTemplate("apache-2", "{Apache License, Version 2}"),
    LicenseTemplate("cc-by-nc", "{CC BY-NC}"),
)

# Standard notices, opening text and SPDX identifiers of common licenses.
LICENSE_NOTICES = (
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person {obtaining a copy} of this"
        " software and associated documentation files",
    ),
    LicenseTemplate("mit", "{SPDX-License-Identifier: MIT}"),
    LicenseTemplate("apache-2", "{SPDX-License-Identifier: Apache-2.0}"),
    LicenseTemplate("apache-2", "Licensed {under the Apache 2.0} License"),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification,"
        " {are permitted} provided that the following conditions are met",
    ),
    LicenseTemplate("bsd", "{SPDX-License-Identifier: BSD}"),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify, and/or distribute} this software for any purpose"
        " {with or without fee} is hereby granted",
    ),
    LicenseTemplate(
        "mpl-2", "is subject to the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    LicenseTemplate(
        "gpl-2", "licensed under the {GNU General Public License, version 2}"
    ),
    LicenseTemplate(
        "gpl-3", "licensed under the {GNU General Public License, version 3}"
    ),
    LicenseTemplate(
        "gpl-2",
        "under the terms of the {GNU General Public License} as published by the Free Software"
        " Foundation; either {version 2} of the License",
    ),
    LicenseTemplate(
        "gpl-3",
        "under the terms of the {GNU General Public License} as published by the Free Software"
        " Foundation, either {version 3} of the License",
    ),
    LicenseTemplate("gpl-2", "{SPDX-License-Identifier: GPL-2.0}"),
    LicenseTemplate("gpl-3", "{SPDX-License-Identifier: GPL-3.0}"),
    LicenseTemplate(
        "lgpl", "under the terms of the {GNU Lesser General Public License}"
    ),
    LicenseTemplate(
        "agpl", "under the terms of the {GNU Affero General Public License}"
    ),
    LicenseTemplate("cc-by", "Licensed under {CC BY 4.0}"),
    LicenseTemplate(
        "cc-by",
        "licensed under a {Creative Commons Attribution 4.0} International License",
    ),
    LicenseTemplate("cc-by-sa", "Licensed under {CC BY-SA} 4.0"),
    LicenseTemplate(
        "cc-by-sa", "licensed under a {Creative Commons Attribution-ShareAlike} 4.0"
    ),
    LicenseTemplate("cc-by-nd", "Licensed under {CC BY-ND} 4.0"),
    LicenseTemplate(
        "cc-by-nc", "licensed under a {Creative Commons Attribution-NonCommercial} 4.0"
    ),
    LicenseTemplate("cc0", "{CC0 1.0} Universal"),
    LicenseTemplate(
        "unlicense",
        "{free and unencumbered software} released into the {public domain}",
    ),
    LicenseTemplate("all-rights-reserved", "{All rights reserved}"),
)
