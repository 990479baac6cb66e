"""Currency graph analysis: conversion routes, consistent valuations and arbitrage cycles."""
