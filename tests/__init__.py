"""Tests of the bridgework library."""
