"""Epidemic analysis: cases, deaths and vaccinations by location and date.

Case reports mix country rows with roll-up rows (continents, 'World', etc.), which have a null
continent. Aggregate at a single level to avoid double counting. Death and dose counts arrive as
strings. The feeds also contain revisions and duplicate records. Exploratory reports use all raw
rows unless documented as using only the latest report per location and date.
"""
