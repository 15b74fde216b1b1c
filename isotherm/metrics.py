"""Mappings from topics and analysis column names to indicator codes."""

# Metric codes by topic. The two survival codes belong to both health and life.
TOPIC_CODES = {
    "health": (
        "SH.STA.OW15.ZS",
        "SH.XPD.PCAP",
        "SH.XPD.TOTL.CD",
        "SN.ITK.DEFC.ZS",
        "SP.DYN.TO65.FE.ZS",
        "SP.DYN.TO65.MA.ZS",
    ),
    "life": (
        "SP.DYN.AMRT.FE",
        "SP.DYN.AMRT.MA",
        "SP.DYN.CDRT.IN",
        "SP.DYN.IMRT.IN",
        "SP.DYN.LE00.FE.IN",
        "SP.DYN.LE00.IN",
        "SP.DYN.LE00.MA.IN",
        "SP.DYN.TO65.FE.ZS",
        "SP.DYN.TO65.MA.ZS",
    ),
    "population": (
        "SP.DYN.CBRT.IN",
        "SP.DYN.TFRT.IN",
        "SP.POP.GROW",
        "SP.POP.TOTL",
        "SP.POP.TOTL.FE.ZS",
        "SP.POP.TOTL.MA.ZS",
    ),
    "urban": (
        "SP.URB.GROW",
        "SP.URB.TOTL",
        "SP.URB.TOTL.IN.ZS",
    ),
}

# Metric code for each measure column available to analyses.
MEASURE_CODES = {
    "death_rate": "SP.DYN.CDRT.IN",
    "fertility": "SP.DYN.TFRT.IN",
    "health_spending": "SH.XPD.PCAP",
    "infant_mortality": "SP.DYN.IMRT.IN",
    "life_expectancy": "SP.DYN.LE00.IN",
    "malnutrition": "SN.ITK.DEFC.ZS",
    "population": "SP.POP.TOTL",
    "population_growth": "SP.POP.GROW",
    "urban_growth": "SP.URB.GROW",
    "urban_share": "SP.URB.TOTL.IN.ZS",
}
