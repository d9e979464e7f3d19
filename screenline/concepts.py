"""Named constants for the question ids that jobs use from the clinic's concept dictionary."""

VISIT_REASON = 1834
PREGNANCIES = 5624
BIRTHS = 1053
MENSTRUATION = 2061
PREGNANT = 8351
HIV_STATUS = 6709
VIRAL_LOAD = 856
PRIOR_VIA_DONE = 9589
PRIOR_VIA_RESULT = 7381
PRIOR_BIOPSY_RESULT = 7426

SCREENING_METHOD = 10402
VIA_RESULT = 9434
VIA_FINDINGS = 9590
CERVIX_IMPRESSION = 7484
VAGINA_IMPRESSION = 7490
VULVA_IMPRESSION = 7487
HPV_TEST = 2322
HPV_TYPE = 11776
PAP_RESULT = 7423

TREATMENT_METHOD = 10380
CRYOTHERAPY_STATUS = 11761
LEEP_STATUS = 11762
THERMOCOAGULATION_STATUS = 11763
FOLLOW_UP_PLAN = 7500
RETURN_DATE = 5096

CERVICAL_BIOPSY = 7645
CANCER_STAGE = 9868
SAMPLED_ON = 10060
DIAGNOSED_ON = 9728
NOTIFIED_ON = 10061

ASSESSMENT_NOTES = 7222
OTHER_ANSWER = 1915
OTHER_BIOPSY_RESULT = 7400
OTHER_LAB_TEST = 9538
OTHER_TREATMENT = 10039
