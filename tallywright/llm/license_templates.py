"""Templates for license scanning: common license names and their standard notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies a license. A ``min_similarity`` of 1 requires a complete, contiguous match of its words."""

    label: str
    text: str
    min_similarity: float = 1.0


LICENSE_NAMES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)

EXTRA_LICENSE_NAMES = (
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("reserved", "All rights reserved"),
)

# Opening sentences of the standard license notices. These are often slightly reworded, so they use fuzzy matching.
LICENSE_NOTICES = (
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        0.7,
    ),
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        0.7,
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        0.7,
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        0.7,
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        0.7,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        0.7,
    ),
)

TEMPLATES = (*LICENSE_NAMES, *EXTRA_LICENSE_NAMES, *LICENSE_NOTICES)
