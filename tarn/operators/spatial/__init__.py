"""Spatial operators on vertex and cell tables, which distribute a basin of any size across tasks.

Map coordinates are EPSG:3035 metres, with x increasing eastward and y northward.
"""
