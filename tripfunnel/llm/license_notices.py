"""Default phrases and templates for license scanning."""

# License names, matched wherever their words appear consecutively.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Sentences from official license notices and common one-line statements, mapped to their labels.
# Creative Commons terms (NC, ND, SA) are labelled in addition to the base license.
TEMPLATES = {
    "released under the MIT license": "mit",
    "licensed under the MIT license": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software and associated documentation files, to deal in the Software without "
    "restriction": "mit",
    "Licensed under the Apache License, Version 2.0": "apache",
    "Unless required by applicable law or agreed to in writing, software distributed under the "
    'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY '
    "KIND": "apache",
    "licensed under the GNU General Public License": "gpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU General Public License as published by the Free Software Foundation": "gpl",
    "GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted": "isc",
    "subject to the terms of the Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "CC0 1.0 Universal": "cc0",
    "licensed under CC BY": "cc-by",
    "licensed under Creative Commons Attribution": "cc-by",
    "CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "CC BY-ND": "cc-by-nd",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "All rights reserved": "all-rights-reserved",
}
