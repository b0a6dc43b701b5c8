"""Operators on the graph of users who have businesses in common.

A graph is an undirected edge list (``links``) that stores each edge once, with ``src < dst``. Each connected
component (also called a *network*) is identified by its smallest vertex.
"""
