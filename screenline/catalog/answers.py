"""Answer lists shared by multiple fields, as concept dictionary ids in priority order."""

YES_NO = {1065: 1, 1066: 0}
NEGATIVE_POSITIVE = (664, 703)
NEGATIVE_POSITIVE_UNKNOWN = (664, 703, 1067)

MENSTRUATING_OR_MENOPAUSAL = (5989, 6496)
REASONS_NOT_PREGNANT = (9729, 9730, 9731, 9732)

# Normal, genital warts, suspicious of cancer.
VAGINA_IMPRESSIONS = (1115, 1447, 9181)
VULVA_IMPRESSIONS = (1115, 1447, 9177)

# Normal, cervical intraepithelial neoplasia (CIN) grades 1 to 3, carcinoma.
CIN_GRADES_OR_CARCINOMA = (1115, 7424, 7425, 7216, 7421)

# Normal, ASCUS, AGUS, LSIL, HSIL, squamous cell carcinoma, adenocarcinoma.
PAP_HISTORY = (1115, 7417, 7418, 7419, 7420, 7421, 7422)

SPECIMEN_RESULTS = (1115, 149, 9620, 7424, 7425, 7216, 7421, 9618)
LESION_SIZES = (7474, 9619, 7476)
YES_NO_NOT_DONE = {**YES_NO, 1118: 2}
BIOPSY_OR_LEEP = (10202, 7147)
SUPERFICIAL_OR_DEEP = (8266, 8267)
CANCER_STAGES = (9852, 9856, 9860, 9864)

# Histology findings by sampled site, each starting with normal.
CERVIX_HISTOLOGY = (
    1115,
    7424,
    7425,
    7216,
    1447,
    149,
    8282,
    9620,
    8276,
    9617,
    9621,
    7421,
    7422,
    9618,
)
VAGINA_HISTOLOGY = (
    1115,
    7492,
    7491,
    7435,
    6537,
    1447,
    8282,
    9620,
    8276,
    9617,
    9621,
    7421,
    7422,
    9618,
)
VULVA_HISTOLOGY = (
    1115,
    7489,
    7488,
    7483,
    9618,
    1447,
    8282,
    9620,
    8276,
    9617,
    9621,
    7421,
    7422,
)
CURETTAGE_HISTOLOGY = (
    1115,
    7424,
    7425,
    7216,
    149,
    8282,
    9620,
    8276,
    9617,
    9621,
    7421,
    7422,
    9618,
)
ENDOMETRIUM_HISTOLOGY = (1115, 8276, 9617, 9621, 9618, 7421, 8282, 9620, 7422)

# Post-biopsy plans. Follow-up in three months and in three to six months both map to code 2.
BIOPSY_PLANS = {
    9725: 1,
    9178: 2,
    7498: 2,
    7496: 3,
    7497: 4,
    7499: 5,
    6105: 6,
    7147: 7,
    7466: 8,
    10200: 9,
}
